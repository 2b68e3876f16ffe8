"""The rounding helpers against exact rational arithmetic on many generated cases."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import rounded_decimal_ratio, rounded_ratio, rounded_signed_ratio


def half_away(value: Fraction, digits: int) -> float:
    scaled = abs(value) * 10 ** digits
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    result = Fraction(whole, 10 ** digits)
    return float(-result if value < 0 else result)


counts = st.lists(st.tuples(st.integers(0, 10 ** 7), st.integers(1, 10 ** 7)), min_size=1, max_size=200)
signed = st.lists(st.tuples(st.integers(-10 ** 6, 10 ** 6), st.integers(1, 10 ** 6)), min_size=1, max_size=200)
money = st.lists(
    st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(-10 ** 12, 10 ** 12).filter(lambda v: v != 0)),
    min_size=1,
    max_size=200,
)


@settings(max_examples=15, deadline=None)
@given(pairs=counts, digits=st.sampled_from([0, 1, 2, 4]), factor=st.sampled_from([1, 100]))
def test_count_ratios_round_half_up_exactly(spark, pairs, digits, factor):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(rounded_ratio(F.col("n"), F.col("d"), digits, factor).alias("v")).collect()]
    assert got == [half_away(Fraction(factor * n, d), digits) for n, d in pairs]


@settings(max_examples=10, deadline=None)
@given(pairs=signed)
def test_signed_ratios_round_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(rounded_signed_ratio(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    assert got == [half_away(Fraction(n, d), 2) for n, d in pairs]


@settings(max_examples=10, deadline=None)
@given(pairs=money, digits=st.sampled_from([1, 2, 4]), factor=st.sampled_from([1, 100]))
def test_decimal_ratios_round_half_away_exactly(spark, pairs, digits, factor):
    # Amounts in cents become decimal(20,2); the fee-like numerator keeps six places.
    rows = [(Decimal(n).scaleb(-6), Decimal(d).scaleb(-2)) for n, d in pairs]
    schema = T.StructType([T.StructField("n", T.DecimalType(20, 6)), T.StructField("d", T.DecimalType(20, 2))])
    df = spark.createDataFrame(rows, schema)
    got = [r.v for r in df.select(rounded_decimal_ratio(F.col("n"), F.col("d"), digits, factor).alias("v")).collect()]
    expected = [half_away(Fraction(factor) * Fraction(n) / Fraction(d), digits) for n, d in rows]
    assert got == expected


def test_count_ratios_stay_exact_beyond_double_precision(spark):
    n, d = 123_456_789_012_345, 987_654_321_987_654
    df = spark.createDataFrame([(n, d)], "n long, d long")
    row = df.select(rounded_ratio(F.col("n"), F.col("d"), 4).alias("v"), rounded_ratio(F.col("n"), F.col("d"), 1, 100).alias("p")).first()
    assert (row.v, row.p) == (half_away(Fraction(n, d), 4), half_away(Fraction(100 * n, d), 1))
