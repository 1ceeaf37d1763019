"""Detect PII: email addresses, IP addresses, card numbers and phone numbers.

Regex rules detect the standard formats. A character-level BiLSTM-CRF scans each full text for what
they miss, such as ``name [at] host [dot] org`` or a phone number without a country code.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, inline, lit, row_number, xxhash64

from shelfshift.llm.pii_examples import split_into_excerpts, build_labelled_examples
from shelfshift.llm.pii_rules import KINDS, find_base_spans, is_valid
from shelfshift.llm.spans import SPANS_TYPE, Span, spans_to_arrow
from shelfshift.llm.tagger import SpanTagger, train_tagger
from shelfshift.llm.text import map_texts


def fit_pii_tagger(
    docs: DataFrame,
    max_texts: int = 8000,
    max_excerpts: int = 1000,
    excerpt_chars: int = 120,
    num_synthetic: int = 8000,
    seed: int = 0,
) -> SpanTagger:
    """Train a PII tagger on an unlabelled corpus.

    About ``max_texts`` full texts are sampled, labelled by the base rules and split into excerpts
    of about ``excerpt_chars`` characters. Training uses at most ``max_excerpts`` of them, half with
    spans and half without, drawn from anywhere in the texts. ``pii_examples`` adds
    ``num_synthetic`` synthetic examples, so even an empty corpus produces a working tagger. To
    train on hand-labelled spans, call ``train_tagger``.
    """

    def split_batch(texts: list[str]) -> pa.Array:
        dtype = pa.list_(
            pa.struct([("excerpt", pa.string()), ("has_span", pa.bool_())])
        )
        return pa.array(
            [list(split_into_excerpts(text, excerpt_chars)) for text in texts], dtype
        )

    def hash_to_fraction(column: str) -> Column:
        return xxhash64(lit(seed), column) / 2.0**64 + 0.5

    excerpts = map_texts(
        "text", split_batch, "array<struct<excerpt string, has_span boolean>>"
    )
    rank = row_number().over(
        Window.partitionBy("has_span").orderBy(hash_to_fraction("excerpt"))
    )
    sample_df = (
        docs.filter(hash_to_fraction("text") * docs.count() < max_texts)
        .select(excerpts.alias("excerpts"))
        .select(inline("excerpts"))
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= max_excerpts // 2)
    )
    examples = build_labelled_examples(
        sorted(row.excerpt for row in sample_df.collect()), num_synthetic, seed
    )
    return train_tagger(examples, KINDS, seed=seed)


def find_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column of the PII in each full ``text``, ordered by ``KINDS``, then start.

    All base rule spans are included and flagged as ``base``. A tagger span is added if it overlaps
    no base span, does not split a run of digits and passes validation for its kind. Null or empty
    text has no spans. All rows are preserved without a shuffle, and duplicates get identical
    results. Empty input gives empty output. An existing ``spans`` column is replaced.
    """

    def scan_batch(texts: list[str]) -> pa.Array:
        return spans_to_arrow(list(map(_merge_base_spans, texts, tagger.tag(texts))))

    return docs.withColumn(
        "spans", map_texts("text", scan_batch, SPANS_TYPE, max_bytes=1 << 20)
    )


def _is_between_digits(text: str, offset: int) -> bool:
    return 0 < offset < len(text) and text[offset - 1 : offset + 1].isdigit()


def _merge_base_spans(text: str, tagged: list[Span]) -> list[Span]:
    spans = find_base_spans(text)
    base_mask = bytearray(len(text))
    for span in spans:
        base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    for span in tagged:
        region = slice(span.start, span.end)
        splits_number = _is_between_digits(text, span.start) or _is_between_digits(
            text, span.end
        )
        if (
            not splits_number
            and not any(base_mask[region])
            and is_valid(span.kind, text[region])
        ):
            spans.append(span)
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))
