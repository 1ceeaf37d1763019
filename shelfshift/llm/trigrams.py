"""A trigram index over a segment of texts, and translation of regexes into index queries.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and patterns are both
encoded as UTF-8 with A-Z lowercased, so one index serves case-sensitive and case-insensitive rules.

Patterns are parsed with the standard library's ``re._parser``. It is a private module, has had
that name since Python 3.11, and is tested here with 3.13.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

from shelfshift.llm.arrays import sorted_distinct

# A posting packs a 24-bit trigram and an 8-bit text index.
SEGMENT_TEXTS = 256
# A subpattern that matches more strings than this is treated as matching anything.
_MAX_STRINGS = 12


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset[Query | bytes]


MATCH_ALL = Query(True, frozenset())


def _all_of(parts: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _as_query(found: Query | set[bytes]) -> Query:
    if isinstance(found, Query):
        return found
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in found
    )


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text containing a match of ``pattern`` under ``re.ASCII``.

    Returns ``MATCH_ALL`` if the pattern has no required trigram.
    """
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def _analyze_sequence(nodes: Iterable[tuple]) -> Query | set[bytes]:
    """Return the exact strings the concatenated nodes match, or a query if there are too many."""
    required, strings = [], {b""}
    for node in nodes:
        result = _analyze_node(*node)
        if isinstance(result, Query):
            required += [_as_query(strings), result]
            strings = {b""}
        elif len(strings) * len(result) > _MAX_STRINGS:
            required.append(_as_query(strings))
            strings = result
        else:
            strings = {prefix + suffix for prefix in strings for suffix in result}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _analyze_node(opcode: int, value) -> Query | set[bytes]:
    if opcode is syntax.LITERAL:
        return {chr(value).encode(errors="surrogatepass").lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyze_sequence(value[3])
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode is syntax.IN:
        members = _analyze_alternation([_analyze_node(*member) for member in value])
        return MATCH_ALL if isinstance(members, Query) else members
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_STRINGS:
        return _analyze_alternation(
            [
                _analyze_node(syntax.LITERAL, code)
                for code in range(value[0], value[1] + 1)
            ]
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if max_repeats <= 3:
            return _analyze_alternation(
                [
                    _analyze_sequence(list(body) * n)
                    for n in range(min_repeats, max_repeats + 1)
                ]
            )
        return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyze_alternation(branches: list[Query | set[bytes]]) -> Query | set[bytes]:
    if not any(isinstance(branch, Query) for branch in branches):
        strings = set().union(*branches)
        if len(strings) <= _MAX_STRINGS:
            return strings
    return _any_of(map(_as_query, branches))


class TrigramIndex:
    """An inverted index of the trigrams in at most ``SEGMENT_TEXTS`` texts."""

    def __init__(self, texts: Sequence[str]):
        if len(texts) > SEGMENT_TEXTS:
            raise ValueError(f"A segment holds at most {SEGMENT_TEXTS} texts")
        encoded = [text.encode().lower() for text in texts]
        self._size = len(texts)
        text_indices = np.repeat(
            np.arange(self._size, dtype=np.uint8), [len(text) for text in encoded]
        )
        data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint32)
        postings = data[:-2] << 24 | data[1:-1] << 16 | data[2:] << 8 | text_indices[2:]
        self._postings = sorted_distinct(
            postings[text_indices[:-2] == text_indices[2:]]
        )

    def search(self, query: Query | bytes) -> set[int]:
        """Return the indices of texts matching ``query``, by posting list intersection and union."""
        if isinstance(query, bytes):
            min_posting = np.uint32(int.from_bytes(query, "big") << 8)
            start = self._postings.searchsorted(min_posting)
            stop = self._postings.searchsorted(min_posting | np.uint32(0xFF), "right")
            return set((self._postings[start:stop] & 0xFF).tolist())
        if not query.needs_all:
            return set().union(*map(self.search, query.parts))
        candidates = set(range(self._size))
        for part in query.parts:
            if candidates:
                candidates &= self.search(part)
        return candidates
