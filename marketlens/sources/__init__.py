from marketlens.sources.tables import (
    TABLE_NAMES,
    Tables,
    load_tables,
    read_csv_table,
    read_table,
    write_csv_table,
)

__all__ = ["TABLE_NAMES", "Tables", "load_tables", "read_csv_table", "read_table", "write_csv_table"]
