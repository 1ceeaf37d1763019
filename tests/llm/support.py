"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from contextlib import contextmanager
from random import Random

import pyarrow as pa
import pytest

from tests.support import settings

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "ri", "sa", "vo"],
    "bb": ["sch", "ung", "ei", "ö", "ber", "keit", "ß", "en"],
    "cc": ["да", "по", "ст", "ов", "ни", "ра", "ко", "ли"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "one two three four",
    "12 34 !?",
    "😀 é\u00a0É İ ſ K \u2028 a\x1cb \x00 end\r\n",
    "w" * 5000,
]
DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_documents_df(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from tuples holding the leading columns of ``DOCUMENT_SCHEMA``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def numbered(spark, texts):
    return create_documents_df(spark, enumerate(texts))


def collect_sorted_by_id(df) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"] or 0)


@contextmanager
def without_broadcasts(spark, wanted: bool = True):
    """Disable broadcast joins so that both sides are shuffled, as they are on a large corpus."""
    overrides = {"spark.sql.autoBroadcastJoinThreshold": "-1"} if wanted else {}
    with settings(spark, overrides), pytest.MonkeyPatch.context() as patch:
        if wanted:
            patch.setattr("shelfshift.operators.joins.BROADCAST_BYTES", -1)
        yield
