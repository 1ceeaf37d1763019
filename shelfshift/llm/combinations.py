"""Prefix-filter signatures built from token combinations (the k-wise scheme of Wang et al., 2016).

Tokens are sorted by ascending frequency and partitioned into frequency classes. A rare token is a
signature by itself. Tokens in the next class are combined in pairs, and the most frequent in
triples, because a combination is far more selective than any one of its tokens.

Each class is hash-partitioned into groups, and combinations are formed within a group, so their
number stays linear in the set size. A token is *covering* if its group has enough preceding tokens
to form a combination. Until two sets share a signature, each covering token lowers their maximum
possible overlap by one. A set's prefix is therefore extended until its covering tokens outnumber
the mismatches that the threshold allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from shelfshift.llm.arrays import mix_hash64, explode_indices


def compute_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    set_size: int,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, the maximum overlap if it is the first match.

    ``set_size`` counts all tokens in the set; ``tokens`` holds only those that also occur in
    another set. A token whose frequency exceeds ``k`` of the ascending ``class_limits`` is combined
    with ``k`` others. Two sets with a Jaccard similarity of at least ``threshold`` always share a
    signature for which both overlap bounds hold.
    """
    order = np.lexsort((tokens, frequencies))
    tokens, classes = mix_hash64(tokens[order]), np.searchsorted(
        class_limits, frequencies[order]
    )
    min_overlap = math.ceil(threshold * set_size)
    # Both sets in a pair need the same grouping, so use the smaller set's power-of-two size tier.
    batches = [
        batch
        for tier in range(min_overlap.bit_length() - 1, set_size.bit_length())
        for batch in _iter_tier_signatures(
            tokens,
            classes,
            min_overlap,
            tier,
            _groups_per_class(tier, threshold, class_limits),
        )
    ]
    return tuple(np.concatenate(column) for column in zip(*batches))


def _groups_per_class(
    tier: int, threshold: Fraction, class_limits: Sequence[int]
) -> int:
    """Return the group count per class: one per two allowed mismatches, or 0 to disable combining.

    The count is capped so that, by the pigeonhole principle, the shared tokens of a matching pair
    form a complete combination in at least one group.
    """
    tier_size = 1 << tier
    max_noncovering = sum(range(len(class_limits) + 1))
    max_groups = (math.ceil(threshold * tier_size) - 1) // max(max_noncovering, 1)
    return min(math.ceil((1 - threshold) * tier_size / 2), max_groups)


def _iter_tier_signatures(
    tokens: np.ndarray,
    classes: np.ndarray,
    min_overlap: int,
    tier: int,
    num_groups: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not num_groups:
        classes, num_groups = np.zeros_like(classes), 1
    group_ids = classes * num_groups + (tokens % np.uint64(num_groups)).astype(np.int64)
    group_order = np.argsort(group_ids, kind="stable")
    rank_in_group = explode_indices(np.bincount(group_ids))[1]
    tokens = tokens[group_order]
    num_needed = classes[group_order]

    is_covering = np.empty(len(tokens), bool)
    is_covering[group_order] = rank_in_group >= num_needed
    max_overlap = (len(tokens) - np.cumsum(is_covering) + is_covering)[group_order]
    idx = np.flatnonzero(is_covering[group_order] & (max_overlap >= min_overlap))

    # Build each combination backwards from its last token, adding earlier tokens in its group.
    signatures = mix_hash64(tokens[idx] + np.uint64(tier))
    max_overlap = max_overlap[idx]
    num_needed = num_needed[idx]
    while True:
        yield signatures[num_needed == 0].view(np.int64), max_overlap[num_needed == 0]
        if not num_needed.any():
            return
        parent, offset = explode_indices(
            np.where(num_needed > 0, rank_in_group[idx], 0)
        )
        idx = idx[parent] - 1 - offset
        max_overlap = max_overlap[parent]
        num_needed = num_needed[parent] - 1
        signatures = mix_hash64(signatures[parent] + tokens[idx])
