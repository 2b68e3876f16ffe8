"""Chat formatting: conversation turns of typed parts become one marked-up training text.

A turn is ``<|im_start|>role``, a line feed, its body, ``<|im_end|>`` and a line
feed. Text parts are escaped so that control strings inside them stay ordinary
text: a backslash goes between ``<`` and ``|``, and reading back takes it out.
Image, audio and document parts become numbered placeholders in the order in
which they stand, and each is recorded with its reference and token cost.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What an attachment expands to in the model's input.
IMAGE_PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 600

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)_\d+\|>")


def escape(text: str) -> str:
    """Put one more backslash between each ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The exact inverse of :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """Flattens the typed parts of one turn, one ``visit_<type>`` method for each type."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        """Take one part; a part without a type is text, and an unknown type is an error."""
        kind = part.get("type") or "text"
        method = getattr(self, f"visit_{kind}", None)
        if method is None:
            raise ValueError(f"unknown part type: {kind}")
        method(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part.get("text") or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part.get(side) or 0) / IMAGE_PATCH_PIXELS) for side in ("width", "height"))
        self._attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part.get("seconds") or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part.get("pages") or 0) * DOCUMENT_TOKENS_PER_PAGE)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        placeholder = f"<|{kind}_{len(self.attachments) + 1}|>"
        self.pieces.append(placeholder)
        self.attachments.append({"placeholder": placeholder, "uri": part.get("uri"), "tokens": max(int(tokens), 1)})


def format_turn(role: str | None, parts: list[dict]) -> tuple[str, int, int, list[dict]]:
    """The marked-up turn, the code points its body spans in it, and its attachments."""
    visitor = PartVisitor()
    for part in parts:
        visitor.visit(part)
    head = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    head, body = f"<|im_start|>{head}\n", "".join(visitor.pieces)
    return f"{head}{body}<|im_end|>\n", len(head), len(head) + len(body), visitor.attachments


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format every turn of conversations (conv_id, turn, role, and text or parts).

    ``parts`` is an array of structs with type, text, uri, width, height, seconds
    and pages, as far as needed; without that column a turn is its text. Returns
    conv_id, turn, role, formatted, loss_start, loss_end (code points of formatted
    under the loss mask; equal where nothing is trained), attachments and
    attachment_tokens. Formatting is row by row, so nothing is shuffled; joined in
    order of turn, the rows are the training text. A null text or role is empty.
    """
    has_parts = "parts" in turns.columns
    content = "parts" if has_parts else "text"

    def formatted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for role, value in zip(frame["role"], frame[content], strict=True):
                role = role if isinstance(role, str) else ""
                if has_parts:
                    parts = [] if value is None else [part if isinstance(part, dict) else part.asDict() for part in value]
                else:
                    parts = [{"text": value if isinstance(value, str) else ""}]
                text, start, end, attachments = format_turn(role, parts)
                rows.append((text, start, end if role == trained_role else start, attachments, sum(a["tokens"] for a in attachments)))
            columns = ["formatted", "loss_start", "loss_end", "attachments", "attachment_tokens"]
            yield pd.concat([frame[["conv_id", "turn", "role"]].reset_index(drop=True), pd.DataFrame(rows, columns=columns)], axis=1)

    kinds = dict(turns.dtypes)
    schema = (
        "conv_id string, turn string, role string, formatted string, loss_start long, loss_end long, "
        "attachments array<struct<placeholder: string, uri: string, tokens: long>>, attachment_tokens long"
    )
    # Ids travel as text, because pandas turns whole numbers beside nulls into floats.
    named = [F.col(name).cast("string").alias(name) for name in ("conv_id", "turn")]
    found = turns.select(*named, "role", content).mapInPandas(formatted, schema)
    return found.withColumns({name: F.col(name).cast(kinds[name]) for name in ("conv_id", "turn")})


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a formatted text; placeholders are left out."""
    for head, body in _TURN.findall(formatted):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
        yield role, unescape(_PLACEHOLDER.sub("", body))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for each turn), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars. Turns go in order of turn, nulls first; turns that tie are
    ordered by role and content. A digest needs its text in order, so each
    conversation is read by one task, as a sorted stream that holds one batch.
    Turns without a conv_id are one conversation.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None

        def row() -> tuple:
            turns, loss, n_turns, loss_chars, chars = state
            return current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for frame in frames:
            done = []
            for conv_id, text, start, end in zip(frame["conv_id"].tolist(), frame["formatted"], frame["loss_start"].tolist(), frame["loss_end"].tolist(), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append(row())
                    current, state = conv_id, [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                for role, body in read_turns(text):
                    state[0].update(f"{role}\n{body}\n".encode())
                    state[2] += 1
                trained = unescape(_PLACEHOLDER.sub("", text[start:end]))
                state[1].update(trained.encode())
                state[3] += len(trained)
                state[4] += len(text)
            yield pd.DataFrame(done, columns=names)
        if state is not None:
            yield pd.DataFrame([row()], columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = dict(formatted.dtypes)["conv_id"]
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", F.coalesce("role", F.lit("")), "formatted")
    digested = ordered.select(F.col("conv_id").cast("string").alias("conv_id"), "formatted", "loss_start", "loss_end").mapInPandas(
        digest, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return digested.withColumn("conv_id", F.col("conv_id").cast(kind))
