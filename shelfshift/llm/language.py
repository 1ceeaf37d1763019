"""Language identification with a string kernel.

Texts are compared with the blended-spectrum presence kernel: the number of character n-grams they
share, of all lengths up to a limit, normalized so that self-similarity is 1. Each language has a
one-vs-rest kernel ridge regression. The Nystroem approximation restricts the regressions to the
span of a few landmark texts, so model size is independent of corpus size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    from_json,
    greatest,
    lit,
    octet_length,
    size,
    xxhash64,
)

from shelfshift.llm.arrays import run_start_mask, sorted_distinct, explode_indices
from shelfshift.llm.memory import release_spare_memory
from shelfshift.llm.overlaps import SetIndex
from shelfshift.llm.text import (
    code_points,
    map_texts,
    iter_batch_slices,
    struct_array,
    with_struct_fields,
)
from shelfshift.session import ScratchWorkspace, measured

UNDETERMINED = "und"

# N-grams are hashed to 22 bits; the upper bits of a 32-bit key hold the text's index in the batch.
_NGRAM_BITS = 22
_BATCH_ROWS = 128
_BATCH_BYTES = 1 << 17
_SEGMENT_CHARS = 1 << 18
_MAX_PREFERRED_LANDMARK_BYTES = 1 << 14
_WEIGHT_BYTES = 1 << 25
_MAX_COLLECT_BYTES = 1 << 27
_TRAINING_TASKS = 8
# Regression targets are 0 and 1. This scale maps a margin of 1 to a probability of about 0.9999.
# It is increased beyond four languages so that the number of classes does not dilute a clear margin.
_SOFTMAX_SCALE = 10.0


def ngram_sets(texts: Sequence[str], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs for lengths from 1 to ``longest``.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    padded = [f" {text.lower()} " for text in texts]
    codes = code_points("".join(padded))
    key_prefixes = np.arange(len(texts), dtype=np.uint32) << _NGRAM_BITS
    text_ids = np.repeat(key_prefixes, [len(text) for text in padded])
    is_separator = (codes < ord("a")) | ((codes > ord("z")) & (codes < 128))
    keep_mask = ~is_separator | run_start_mask(is_separator) | run_start_mask(text_ids)
    codes = np.maximum(codes * ~is_separator, ord(" "))[keep_mask]
    text_ids = text_ids[keep_mask]

    distinct_keys = np.empty(0, np.uint32)
    for start in range(0, len(codes), _SEGMENT_CHARS):
        segment = slice(start, start + _SEGMENT_CHARS + longest - 1)
        chars = codes[segment]
        segment_text_ids = text_ids[segment]
        key_arrays = [distinct_keys]
        hashes = np.zeros(len(chars), np.uint32)
        for offset in range(min(longest, len(chars))):
            count = len(chars) - offset
            hashes = (hashes[:count] + chars[offset:]) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
            keys = segment_text_ids[offset:] | (hashes >> (32 - _NGRAM_BITS))
            key_arrays.append(
                keys[segment_text_ids[offset:] == segment_text_ids[:count]]
            )
        distinct_keys = sorted_distinct(np.concatenate(key_arrays))
    return distinct_keys >> _NGRAM_BITS, distinct_keys & ((1 << _NGRAM_BITS) - 1)


def has_letter(text: str) -> Column:
    return col(text).rlike(r"\p{L}")


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Fitted one-vs-rest regressions, stored as ``coefficients`` per landmark and language.

    For the ``ngrams`` most common among landmarks, coefficients are pre-aggregated into
    ``weights``. Scoring then takes one matrix product per batch and gives the same result as
    evaluating the kernel for every text and landmark. With many languages, weights for all n-grams
    exceed the memory budget, so the ``rare`` ones are scored through the kernel.
    """

    languages: tuple[str, ...]
    longest: int
    ngrams: np.ndarray
    weights: np.ndarray
    rare: SetIndex
    coefficients: np.ndarray

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_places"}

    @cached_property
    def _places(self) -> np.ndarray:
        weight_indices = np.full(1 << _NGRAM_BITS, -1, np.int32)
        weight_indices[self.ngrams] = np.arange(len(self.ngrams))
        return weight_indices

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Return the raw regression score for each text and language."""
        text_ids, ngram_hashes = ngram_sets(texts, self.longest)
        weight_indices = self._places.take(ngram_hashes)
        # N-grams without precomputed weights map to the last column.
        used_mask = np.zeros(len(self.ngrams) + 1, bool)
        used_mask[weight_indices] = used_mask[-1] = True
        presence = np.zeros((len(texts), used_mask.sum()), np.float32)
        presence[text_ids, (np.cumsum(used_mask) - 1)[weight_indices]] = 1
        scores = presence[:, :-1] @ self.weights[used_mask[:-1]]
        scores = (
            scores
            + self.rare.overlaps(text_ids, ngram_hashes, len(texts)) @ self.coefficients
        )
        return scores / np.sqrt(np.bincount(text_ids))[:, None]

    def predict(self, texts: list[str]) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if self.languages and valid_indices:
            outputs = self.outputs([texts[i] for i in valid_indices])
            shifted_outputs = outputs - outputs.max(axis=1, keepdims=True)
            predictions[valid_indices] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scale = _SOFTMAX_SCALE * max(1, math.log(len(self.languages), 4))
            scores[valid_indices] = 1 / np.exp(scale * shifted_outputs).sum(axis=1)
        return struct_array(lang_pred=pa.array(predictions, pa.string()), score=scores)


def fit_language_model(
    labelled_docs: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 384,
    landmarks_per_language: int = 6,
    longest_ngram: int = 4,
    ridge: float = 0.01,
    max_model_bytes: int = 1 << 29,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``. No other column is read.

    Training uses up to about ``texts_per_language`` distinct texts per language. Sampling is
    hash-based, so row order and duplicates have no effect. Rows with a null language or no letters
    are ignored; if no rows remain, the model always predicts ``und``.

    Each language gets an equal share of ``landmarks``, with a minimum of
    ``landmarks_per_language``. Only their n-grams and the normal equations are collected to the
    driver. Raises ``ValueError`` if either exceeds ``max_model_bytes``, which by default happens
    at around 1,250 languages.
    """

    def check_size(num_bytes: int) -> None:
        if num_bytes > max_model_bytes:
            raise ValueError(
                "The languages or their landmarks need more than max_model_bytes"
            )

    valid_docs = labelled_docs.filter(col("lang").isNotNull() & has_letter("text"))
    valid_docs = valid_docs.select("lang", "text", xxhash64("text").alias("hash"))
    text_counts = valid_docs.groupBy("lang").agg(approx_count_distinct("hash"))
    text_counts = dict(text_counts.orderBy("lang").take(math.isqrt(max_model_bytes)))
    languages = tuple(text_counts)
    check_size(16 * len(languages) ** 2)
    if not languages:
        empty = np.empty(0, np.int32)
        return _build_model((), longest_ngram, empty, empty, np.empty((0, 1)))

    text_count = from_json(lit(json.dumps(text_counts)), "map<string, long>")[
        col("lang")
    ]
    ranked_docs = valid_docs.withColumn(
        "rank", (col("hash") / 2.0**64 + 0.5) * text_count
    )
    with ScratchWorkspace(labelled_docs.sparkSession) as workspace:
        sample = workspace.table(
            ranked_docs.filter(col("rank") <= texts_per_language).distinct()
        )
        quota = max(landmarks // len(languages), landmarks_per_language)
        size_metrics = array(F.count("*"), F.sum(size("ngrams")))
        landmarks_df = _select_landmarks(sample, quota, longest_ngram)
        landmarks_df, (num_landmarks, num_ngrams) = measured(
            workspace.table, landmarks_df, size_metrics
        )
        check_size(
            8 * max(num_ngrams, num_landmarks * (num_landmarks + len(languages)))
        )

        ngram_lists = landmarks_df.toArrow().sort_by("hash")["ngrams"]
        lengths = np.asarray(pc.list_value_length(ngram_lists))
        ngram_hashes = np.asarray(pc.list_flatten(ngram_lists))
        landmark_ids = explode_indices(lengths)[0]
        scale = 1 / np.sqrt(lengths)
        index = SetIndex(landmark_ids, ngram_hashes, num_landmarks)
        gram, moments = _compute_normal_equations(
            sample, languages, index, scale, longest_ngram
        )

    kernel = index.overlaps(landmark_ids, ngram_hashes, num_landmarks) * np.outer(
        scale, scale
    )
    coefficients = np.linalg.solve(
        gram + ridge * kernel + 1e-8 * np.eye(num_landmarks), moments
    )
    return _build_model(
        languages,
        longest_ngram,
        landmark_ids,
        ngram_hashes,
        coefficients * scale[:, None],
    )


def _select_landmarks(sample: DataFrame, quota: int, longest: int) -> DataFrame:
    """Return ``hash`` and ``ngrams`` for ``quota`` texts per language. Very long texts rank last."""

    def extract_ngrams(texts: list[str]) -> pa.Array:
        text_ids, ngram_hashes = ngram_sets(texts, longest)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ngram_hashes.astype(np.int32)
        )

    length_penalty = greatest(octet_length("text"), lit(_MAX_PREFERRED_LANDMARK_BYTES))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(length_penalty, "hash")
    )
    ngram_lists = map_texts(
        "text", extract_ngrams, "array<int>", _BATCH_BYTES, _BATCH_ROWS
    )
    landmarks_df = sample.withColumn("place", row_number).filter(col("place") <= quota)
    return landmarks_df.select("hash", ngram_lists.alias("ngrams"))


def _compute_normal_equations(
    sample: DataFrame,
    languages: tuple[str, ...],
    index: SetIndex,
    scale: np.ndarray,
    longest: int,
) -> list[np.ndarray]:
    """Compute K'K and K'Y for the sample-by-landmark kernel K and one-hot language labels Y."""
    shape = len(scale), len(scale) + len(languages)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in iter_batch_slices(
                pc.binary_length(batch["text"]), 4 * _BATCH_BYTES, 4 * _BATCH_ROWS
            ):
                columns = batch[chunk].to_pydict()
                text_ids, ngram_hashes = ngram_sets(columns["text"], longest)
                n_shared = index.overlaps(text_ids, ngram_hashes, len(columns["text"]))
                kernel = n_shared * scale / np.sqrt(np.bincount(text_ids))[:, None]
                targets = np.equal.outer(
                    np.array(columns["lang"], object), np.array(languages, object)
                )
                total += kernel.T @ np.hstack([kernel, targets])
        release_spare_memory()
        yield pa.record_batch({"total": [total.tobytes()]})

    num_partitions = min(
        _TRAINING_TASKS, 1 + _MAX_COLLECT_BYTES // (8 * math.prod(shape))
    )
    training_df = sample.select("lang", "text").coalesce(num_partitions)
    partial_sums = training_df.mapInArrow(accumulate, "total binary").collect()
    return np.hsplit(
        sum(np.frombuffer(total).reshape(shape) for (total,) in partial_sums),
        [len(scale)],
    )


def _build_model(
    languages: tuple[str, ...],
    longest: int,
    landmark_ids: np.ndarray,
    ngram_hashes: np.ndarray,
    coefficients: np.ndarray,
) -> LanguageModel:
    """Build a model from (landmark, n-gram) pairs, precomputing up to ``_WEIGHT_BYTES`` of weights."""
    ngrams, inverse, frequencies = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_common = np.zeros(len(ngrams), bool)
    is_common[
        np.argsort(-frequencies, kind="stable")[
            : _WEIGHT_BYTES // 4 // coefficients.shape[1]
        ]
    ] = True
    weight_columns = (
        np.bincount(inverse, coefs[landmark_ids])[is_common].astype(np.float32)
        for coefs in coefficients.T
    )
    weights = np.stack(list(weight_columns), axis=1)
    rare_index = SetIndex(
        landmark_ids[~is_common[inverse]],
        ngram_hashes[~is_common[inverse]],
        len(coefficients),
    )
    return LanguageModel(
        languages, longest, ngrams[is_common], weights, rare_index, coefficients
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, using only each row's full ``text``.

    A text that is null or has no letters gets ``und`` with score 0. Ties go to the language that
    sorts first. Every row is scored, including duplicates, without a shuffle. Empty input returns
    no rows. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    result_type = "lang_pred string, score double"
    return with_struct_fields(
        docs, map_texts("text", model.predict, result_type, _BATCH_BYTES, _BATCH_ROWS)
    )
