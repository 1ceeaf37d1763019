"""Span type and redaction helpers shared by the PII and secret scanners."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPANS_TYPE = "array<struct<kind string, start long, end long, base boolean>>"


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``base`` is True for matches from the base rules."""

    kind: str
    start: int
    end: int
    base: bool = False


def spans_to_arrow(spans_per_text: Sequence[Sequence[Span]]) -> pa.Array:
    """Convert one list of spans per text to an Arrow array of ``SPANS_TYPE``."""
    types = (pa.string(), pa.int64(), pa.int64(), pa.bool_())
    return pa.array(spans_per_text, pa.list_(pa.struct(zip(Span._fields, types))))


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in ``text`` with a ``[kind]`` placeholder.

    Overlapping spans are merged and take the kind of the first. Null text stays null, and null
    spans leave the text unchanged.
    """

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array, spans_per_text: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans_per_text.to_pylist())
        return pa.array(
            [text and redact_text(text, spans or []) for text, spans in rows],
            pa.string(),
        )

    return arrow_udf(redact_batch, "string")(text, spans)
