"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfshift.llm.arrays import lengths_to_offsets, explode_indices
from shelfshift.llm.memory import release_spare_memory
from shelfshift.llm.text import null_to_empty, iter_batch_slices

TOKEN_DTYPE = np.dtype("<u4")

_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 1 << 16
_MAX_CACHE_BYTES = 1 << 26
# Latin, Greek and Cyrillic lie below this code point. None of their letters composes with another.
_PLAIN_LETTERS_END = 0x530


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def _make_word_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a word-to-ids function with a fast path for letters plus trailing punctuation.

    Normalization and pre-tokenization dominate tokenizer time but barely change such words. The
    fast path precomputes their result for each letter and calls the tokenizer's model directly.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    model = tokenizer.model

    def pre_tokenize(text: str) -> list[str]:
        return [
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        ]

    @lru_cache(maxsize=4096)
    def encode_full_pipeline(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    letters = filter(str.isalpha, map(chr, range(_PLAIN_LETTERS_END)))
    char_map = {letter: "".join(pre_tokenize(letter)) for letter in letters}
    char_map = {
        c: mapped
        for c, mapped in char_map.items()
        if pre_tokenize(f"a{c}a") == [f"a{mapped}a"]
    }
    punctuation = "".join(
        c for c in '!"#$%&)*,.:;?' if pre_tokenize(f"a{c}") == ["a", c]
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not char_map
        or not punctuation
        or any(set(token) <= {*char_map, *punctuation} for token in added_tokens)
    ):
        return encode_full_pipeline
    fast_path_regex = re.compile(
        f"([{''.join(char_map)}]+)([{re.escape(punctuation)}]*)"
    )
    translation_table = str.maketrans(char_map)

    def encode_word(word: str) -> list[int]:
        if match := fast_path_regex.fullmatch(word):
            stem_ids = [
                token.id
                for token in model.tokenize(match[1].translate(translation_table))
            ]
            return stem_ids + encode_full_pipeline(match[2])
        return encode_full_pipeline(word)

    return encode_word


class _WordEncoder:
    """Encoder that caches the token ids of each distinct word. The cache is cleared when full."""

    def __init__(self, tokenizer: Tokenizer):
        self.word_ids = _make_word_tokenizer(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words.nbytes + self.ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        # Probe the batch's words with the cached ones so the hash table stays batch-sized.
        batch_indices = (
            pc.index_in(self.words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))

        ids = self.ids.take(cache_indices).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += self.word_ids(word)
            offsets.append(len(ids))
        id_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.uint32())
        )
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, id_lists])


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    max_piece_tokens: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id`` and split into pieces of ``max_piece_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32). Only the last piece can be shorter, and a null or empty text yields just
    the EOS token. Every row is tokenized, including duplicates and rows with a null id; other
    columns are ignored. The tokenizer file only needs to exist on the driver.

    Set ``by_word`` if the tokenizer drops whitespace and no token spans it. The ids are the same,
    but each word is encoded once per task instead of at every occurrence.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            encodings = (
                tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            ids = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
            return np.concatenate(ids), lengths_to_offsets(
                [len(token_ids) for token_ids in ids]
            )

        encode = _WordEncoder(tokenizer) if by_word else encode_texts
        for batch in batches:
            for row_slice in iter_batch_slices(
                pc.binary_length(batch["text"]), _BATCH_BYTES, _BATCH_ROWS
            ):
                ids, offsets = encode(batch["text"][row_slice])
                ids = np.insert(
                    ids.astype(TOKEN_DTYPE, copy=False), offsets[1:], eos_id
                )
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    ids,
                    np.diff(offsets) + 1,
                    max_piece_tokens,
                )

    def tokenize_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from tokenize_batches(batches)
        release_spare_memory()

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_and_release_memory,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    doc_indices, piece_indices = explode_indices(-(-token_counts // max_tokens))
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    offsets = (lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
