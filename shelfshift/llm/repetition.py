"""Quality filters based on repetition within a document.

Rolling hashes find the word n-grams of each length that occur more than once in a text. The rules
limit the fraction of characters covered by these n-grams or by duplicate lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from shelfshift.llm.arrays import lengths_to_offsets, mix_hash64, run_start_mask
from shelfshift.llm.text import WordBatch, map_texts, struct_array, with_struct_fields

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

# Maximum allowed fraction for each metric, from Rae et al. (2021), table A1.
LIMITS = {
    "dup_lines": 0.30,
    "dup_line_chars": 0.20,
    "top_2gram_chars": 0.20,
    "top_3gram_chars": 0.18,
    "top_4gram_chars": 0.16,
    "dup_5gram_chars": 0.15,
    "dup_6gram_chars": 0.14,
    "dup_7gram_chars": 0.13,
    "dup_8gram_chars": 0.12,
    "dup_9gram_chars": 0.11,
    "dup_10gram_chars": 0.10,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WIDTH = 5
_MAX_NGRAM_WIDTH = 10


def judge_repetition(
    docs: DataFrame, limits: Mapping[str, float] = LIMITS
) -> DataFrame:
    """Add repetition metrics and filter results for each full ``text``, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` are plain counts.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words in 5-grams that occur more than once.
    - ``shares`` has a field for each key of ``LIMITS``. Fields ending in ``_chars`` are fractions
      of ``word_chars``: in duplicate lines, in the most frequent repeated n-gram (ties go to the
      earliest), or in any repeated n-gram. Characters in overlapping n-grams are counted once.
    - ``base_failed`` flags texts with fewer than ten words or more than 20% repeated words.
    - ``failed_rules`` lists the ``shares`` fields that exceed their ``limits``, and ``kept`` is
      true if all checks pass.

    Null or empty text scores 0 on every metric and has ``kept`` set to false. All rows are
    preserved, and duplicates get identical results. Empty input gives empty output. Existing
    columns with these names are replaced.
    """
    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    share_fields = ", ".join(f"{name} double" for name in LIMITS)
    metrics_df = with_struct_fields(
        docs,
        map_texts(
            "text", _compute_metrics, f"{count_fields}, shares struct<{share_fields}>"
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    violations = [
        when(col("shares")[name] > limit, name) for name, limit in limits.items()
    ]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    passes_filters = ~base_failed & (size(failed_rules) == 0)
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "failed_rules": failed_rules,
            "kept": passes_filters,
        }
    )


def _compute_metrics(texts: list[str]) -> pa.StructArray:
    words = WordBatch(texts)
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    continuations = np.searchsorted(
        words.ends, np.flatnonzero(words.data >> 6 == 2), "right"
    )
    word_lengths = (
        words.ends - words.starts - np.bincount(continuations, minlength=len(text_ids))
    )

    def sum_by_text(
        selection: np.ndarray | slice, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[selection], weights, len(texts)).astype(np.int64)

    word_chars = sum_by_text(slice(None), word_lengths)
    line_starts, line_chars, is_dup = _compute_line_stats(words, text_ids, word_lengths)
    dup_lines = sum_by_text(line_starts[is_dup])
    char_counts = {
        "dup_line_chars": sum_by_text(line_starts[is_dup], line_chars[is_dup])
    }
    for width, starts, ngram_ids in _iter_repeated_ngrams(words, text_ids):
        kind = "top" if width < _REPEAT_WIDTH else "dup"
        if kind == "top":
            starts = starts[_top_ngram_mask(ngram_ids, text_ids[starts])]
        in_ngram = np.zeros(len(text_ids), bool)
        for offset in range(width):
            in_ngram[starts + offset] = True
        char_counts[f"{kind}_{width}gram_chars"] = sum_by_text(
            in_ngram, word_lengths[in_ngram]
        )
        if width == _REPEAT_WIDTH:
            repeat_words = sum_by_text(in_ngram)

    symbol_idx = np.flatnonzero(
        np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
    )
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=np.diff(np.searchsorted(symbol_idx, words.text_starts)),
        n_dup_lines=dup_lines,
        n_repeat_words=repeat_words,
        shares=struct_array(
            dup_lines=dup_lines / np.maximum(sum_by_text(line_starts), 1),
            **{
                name: count / np.maximum(word_chars, 1)
                for name, count in char_counts.items()
            },
        ),
    )


def _compute_line_stats(
    words: WordBatch, text_ids: np.ndarray, word_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each non-blank line's first word index, character count and duplicate flag."""
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    bounds = np.searchsorted(words.starts, line_offsets)
    has_words = np.diff(bounds) > 0
    line_starts = bounds[:-1][has_words]
    hashes = words.hash_bytes(
        line_offsets[:-1][has_words], line_offsets[1:][has_words]
    ) ^ mix_hash64(text_ids[line_starts])
    is_dup = np.ones(len(hashes), bool)
    is_dup[np.unique(hashes, return_index=True)[1]] = False
    return (
        line_starts,
        np.diff(lengths_to_offsets(word_lengths)[bounds])[has_words],
        is_dup,
    )


def _iter_repeated_ngrams(
    words: WordBatch, text_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start indices and IDs of the n-grams repeated within a text.

    An n-gram can only repeat if its (n-1)-word prefix does, so each width checks only the positions
    found for the previous width.
    """
    salts = mix_hash64(np.arange(len(words.counts)))
    starts = np.arange(len(text_ids))
    for width in range(2, _MAX_NGRAM_WIDTH + 1):
        starts = starts[starts + width <= words.bounds[text_ids[starts] + 1]]
        hashes = words.hash_windows(starts, width) ^ salts[text_ids[starts]]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        yield width, starts, ngram_ids[is_repeated]


def _top_ngram_mask(ngram_ids: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return a mask selecting the occurrences of each text's most frequent n-gram."""
    order = np.lexsort((-np.bincount(ngram_ids)[ngram_ids], texts))
    return np.isin(ngram_ids, ngram_ids[order[run_start_mask(texts[order])]])
