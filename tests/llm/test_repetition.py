"""Test the repetition metrics against pure-Python word n-gram counts."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from shelfshift.llm.queries import repetition_report
from shelfshift.llm.repetition import LIMITS, judge_repetition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    numbered,
    generate_text,
    split_words,
)


def _expected_metrics(text: str | None) -> tuple[dict, dict]:
    words = split_words(text)
    num_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    ratios = {
        "dup_lines": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_chars": sum(map(len, split_words(" ".join(duplicate_lines))))
        / max(num_chars, 1),
    }
    covered_positions = {}
    for n in range(2, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        ngram_counts = Counter(ngrams).most_common(1 if n < 5 else None)
        repeated_ngrams = {ngram for ngram, count in ngram_counts if count > 1}
        covered_positions[n] = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in repeated_ngrams
            for offset in range(n)
        }
        ratio = sum(len(words[position]) for position in covered_positions[n]) / max(
            num_chars, 1
        )
        ratios[f"{'top' if n < 5 else 'dup'}_{n}gram_chars"] = ratio
    base_failed = len(words) < 10 or 100 * len(covered_positions[5]) > 20 * len(words)
    return ratios, {
        "n_words": len(words),
        "word_chars": num_chars,
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(covered_positions[5]),
        "base_failed": base_failed,
        "kept": not base_failed
        and all(ratios[name] <= limit for name, limit in LIMITS.items()),
    }


def test_metrics_match_reference(spark):
    rng, fragments = Random(0), [
        "a ",
        "b ",
        "a b c d e ",
        "A ",
        "é😀 ",
        "\n",
        "\n",
        "\r",
        "<#> ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    long_text = generate_text(rng, 100_000)
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50),
        f"{long_text}\n{long_text[:500]}",
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(judge_repetition(numbered(spark, texts))),
        strict=True,
    ):
        expected_ratios, expected_counts = _expected_metrics(text)
        assert {name: row[name] for name in expected_counts} == expected_counts
        assert row["shares"] == pytest.approx(expected_ratios)


def test_rules_reject_repetitive_text_that_passes_base_check(spark):
    rng = Random(1)
    text = "".join(f"{generate_text(rng, 6)}\nclick here\n" for _ in range(10))
    (row,) = collect_sorted_by_id(judge_repetition(numbered(spark, [text])))
    assert (
        not row["base_failed"]
        and not row["kept"]
        and "dup_lines" in row["failed_rules"]
    )
    assert judge_repetition(numbered(spark, [text]), limits={}).first().kept


def test_report_keeps_high_quality_sample_documents(spark, sample):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(repetition_report(spark, sample.folder))
    }
    for doc in sample["documents"]:
        assert _expected_metrics(doc.text)[1].items() <= rows_by_id[doc.doc_id].items()
    high_quality_rows = [
        rows_by_id[label.doc_id] for label in sample["labels"] if label.quality
    ]
    assert sum(
        row["kept"] or row["base_failed"] for row in high_quality_rows
    ) >= 0.97 * len(high_quality_rows)
