"""A character-level BiLSTM-CRF tagger, with training and inference in NumPy.

The network reads fixed-length windows. Arrays are laid out as (time, feature, window), so that
one time step for a whole batch, in both directions, is a single matrix product. The gates use hard
(piecewise linear) sigmoid and tanh, which are ten times faster on some processors.

Tags follow the BIO scheme. Tag 0 is "outside". Kind ``k`` uses ``2k + 1`` for a span's first
character and ``2k + 2`` for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np

from shelfshift.llm.arrays import lengths_to_offsets, explode_indices
from shelfshift.llm.spans import Span
from shelfshift.llm.text import code_points

WINDOW = 576
OVERLAP = 96
TRAINING_WINDOW = 64

_OTHER, _PADDING = 128, 129
_WINDOWS_PER_BATCH = 768
_LEAD = 2
_CONSTRAINT_SCORE = 1e4


def _encode_chars(text: str) -> np.ndarray:
    """Encode text as token ids: lowercased ASCII, with one id for digits and one for non-ASCII."""
    table = np.arange(_OTHER + 1, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[ord("0") : ord("9") + 1] = ord("0")
    return table.take(code_points(text), mode="clip")


@dataclass(frozen=True, eq=False)
class SpanTagger:
    """A BiLSTM-CRF model with float32 weights.

    ``recurrent`` maps (embedding, hidden state, 1) to the input, forget, output and candidate gates
    of each direction. ``readout`` maps each direction's (hidden state, 1) to tag scores.
    """

    kinds: tuple[str, ...]
    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.recurrent, self.readout, self.transitions]

    def emissions(self, tokens: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return emission scores as (time, tag, window). ``tape`` records state for backprop."""
        (seq_len, batch_size), embed_size, dtype = (
            tokens.shape,
            len(self.embedding),
            self.embedding.dtype,
        )
        hidden_size = self.readout.shape[2] - 1
        state = np.zeros((2, embed_size + hidden_size + 1, batch_size), dtype)
        state[:, -1] = 1
        cell = np.zeros((2, hidden_size, batch_size), dtype)
        gates = np.empty((2, 4 * hidden_size, batch_size), dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        sigmoids = gates[:, : 3 * hidden_size]
        hidden = state[:, embed_size:-1]
        scores = np.zeros((seq_len, len(self.transitions), batch_size), dtype)
        embedding_table = np.ascontiguousarray(self.embedding.T)
        for step in range(seq_len):
            state[0, :embed_size] = embedding_table.take(tokens[step], axis=0).T
            state[1, :embed_size] = embedding_table.take(tokens[-1 - step], axis=0).T
            np.matmul(self.recurrent, state, out=gates).clip(-1, 1, out=gates)
            sigmoids *= 0.5
            sigmoids += 0.5
            if tape is not None:
                tape.append((state.copy(), gates.copy(), cell.copy()))
            candidate *= input_gate
            cell *= forget_gate
            cell += candidate
            np.multiply(cell.clip(-1, 1, out=candidate), output_gate, out=hidden)
            forward, backward = self.readout @ state[:, embed_size:]
            scores[step] += forward
            scores[-1 - step] += backward
        return scores

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the best tags for (tag, position) ``scores``, assuming "outside" beyond both ends.

        A tagged run must gain enough to cover its transition costs. Positions in no such run are
        pruned as "outside", which splits the sequence into independently decodable segments.
        """
        transitions = self.transitions - self.transitions[0, 0]
        max_incoming = transitions[1:, 1:].max(axis=0)
        boundary_score = (transitions[0, 1:] - max_incoming).max() + transitions[
            1:, 0
        ].max()
        gains = reduce(np.maximum, map(np.add, scores[1:], max_incoming)) - scores[0]
        prefix_sums = np.zeros(len(gains) + 1)
        np.cumsum(gains, dtype=float, out=prefix_sums[1:])
        max_gain = np.maximum.accumulate(prefix_sums[::-1])[-2::-1]
        max_gain -= np.minimum.accumulate(prefix_sums, out=prefix_sums)[:-1]
        edges = np.flatnonzero(
            np.diff(max_gain >= -boundary_score, prepend=False, append=False)
        )
        return self._viterbi(scores, edges[0::2], edges[1::2] - edges[0::2])

    def _viterbi(
        self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Decode all segments as a batch, sorted longest first so active segments form a prefix."""
        order = np.argsort(-lengths)
        starts = starts[order]
        tags = np.zeros(scores.shape[1], np.int8)
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        ).tolist()
        path_scores = np.full((len(scores), len(starts)), -np.inf)
        backpointers = []
        path_scores[0] = 0
        for step, count in enumerate(active_counts):
            candidates = path_scores[:, None, :count] + self.transitions[:, :, None]
            backpointers.append(candidates.argmax(axis=0).astype(np.int8))
            path_scores[:, :count] = (
                candidates.max(axis=0) + scores[:, starts[:count] + step]
            )
        tag = (path_scores + self.transitions[:, :1]).argmax(axis=0)
        for step, count in reversed(list(enumerate(active_counts))):
            tags[starts[:count] + step] = tag[:count]
            tag[:count] = backpointers[step][tag[:count], np.arange(count)]
        return tags

    def tag(self, texts: Sequence[str], window_size: int = WINDOW) -> list[list[Span]]:
        """Predict the spans in each text, without truncation.

        Adjacent windows overlap by ``OVERLAP`` characters. Scores are linearly blended there, with
        zero weight near each window's edge. The whole text is then decoded as one sequence, so
        transitions across window boundaries are scored like any other.
        """
        stride = window_size - OVERLAP
        lengths = np.array([len(text) for text in texts], np.int64)
        window_counts = -(-(_LEAD + lengths) // stride)
        text_idx, window_idx = explode_indices(window_counts)
        offsets = lengths_to_offsets(window_counts * stride + OVERLAP)
        padded = np.full(offsets[-1] + window_size, _PADDING, np.uint8)
        encoded_texts = np.split(
            _encode_chars("".join(texts)), lengths_to_offsets(lengths)[1:-1]
        )
        for offset, encoded in zip(offsets + _LEAD, encoded_texts):
            padded[offset : offset + len(encoded)] = encoded

        windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)
        blend = np.linspace(2.5, -1.5, OVERLAP, dtype=np.float32).clip(0, 1)[
            :, None, None
        ]
        scores = np.empty((len(self.transitions), len(text_idx), stride), np.float32)
        tail = np.zeros((OVERLAP, len(scores), 1), np.float32)
        for batch in np.array_split(
            np.arange(len(text_idx)), 1 + len(text_idx) // _WINDOWS_PER_BATCH
        ):
            tokens = windows[offsets[text_idx[batch]] + window_idx[batch] * stride]
            emissions = self.emissions(np.ascontiguousarray(tokens.T, np.intp))
            prev_tails = np.concatenate([tail, emissions[stride:]], axis=2)
            prev_tails, tail = prev_tails[:, :, :-1], prev_tails[:, :, -1:]
            emissions[:OVERLAP] += (prev_tails - emissions[:OVERLAP]) * (
                blend * (window_idx[batch] > 0)
            )
            emissions[:, 0][tokens.T == _PADDING] = _CONSTRAINT_SCORE
            scores[:, batch] = emissions[:stride].transpose(1, 2, 0)

        tags = self.decode(scores.reshape(len(scores), -1))
        starts = lengths_to_offsets(window_counts * stride)
        return [
            self._spans(tags[pos : pos + size])
            for pos, size in zip(starts + _LEAD, lengths)
        ]

    def _spans(self, tags: np.ndarray) -> list[Span]:
        if not tags.any():
            return []
        kinds = (tags + 1) // 2
        edges = np.flatnonzero(
            (np.diff(kinds, prepend=0) != 0) | (tags % 2 == 1)
        ).tolist()
        runs = pairwise([*edges, len(tags)])
        return [
            Span(self.kinds[kinds[start] - 1], start, end)
            for start, end in runs
            if kinds[start]
        ]


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    hidden_size: int = 12,
    embedding_size: int = 7,
    steps: int = 700,
    batch_size: int = 48,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger on labelled ``(text, spans)`` by maximising the CRF likelihood with Adam."""
    rng = np.random.default_rng(seed)
    num_tags = 2 * len(kinds) + 1

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    tagger = SpanTagger(
        tuple(kinds),
        embedding=init_weights(0.3, embedding_size, _PADDING + 1),
        recurrent=init_weights(
            0.15, 2, 4 * hidden_size, embedding_size + hidden_size + 1
        ),
        readout=init_weights(0.15, 2, num_tags, hidden_size + 1),
        transitions=init_weights(0.01, num_tags, num_tags),
    )
    tagger.recurrent[:, hidden_size : 2 * hidden_size, -1] = 1

    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger.weights] for _ in range(2)
    )
    batches = _training_batches(examples, tagger.kinds, batch_size, rng)
    for step, batch in zip(range(1, steps + 1), batches):
        lr = learning_rate * min(1.0, 3 * (1 - (step - 1) / steps))
        gradients = loss_and_gradients(tagger, *batch)[1]
        clip_scale = min(
            1.0, 5 / np.sqrt(sum((grad**2).sum() for grad in gradients) + 1e-12)
        )
        for weights, m, v, grad in zip(
            tagger.weights, first_moments, second_moments, gradients
        ):
            m += 0.1 * (grad * clip_scale - m)
            v += 0.01 * ((grad * clip_scale) ** 2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return tagger


def _training_batches(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: tuple[str, ...],
    batch_size: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(tokens, tags)`` for windows randomly sampled from the concatenated examples."""
    offsets = lengths_to_offsets([len(text) + 2 for text, _ in examples])
    tokens = np.full(offsets[-1] + TRAINING_WINDOW, _PADDING, np.uint8)
    tags = np.zeros(len(tokens), np.uint8)
    for offset, (text, spans) in zip(offsets, examples):
        tokens[offset : offset + len(text)] = _encode_chars(text)
        for span in spans:
            tags[offset + span.start : offset + span.end] = (
                2 * kinds.index(span.kind) + 2
            )
            tags[offset + span.start] -= 1
    while True:
        indices = np.arange(TRAINING_WINDOW)[:, None] + rng.integers(
            0, offsets[-1] + 1, batch_size
        )
        yield tokens[indices].astype(np.intp), tags[indices].astype(np.intp)


def loss_and_gradients(
    tagger: SpanTagger, tokens: np.ndarray, tags: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Return the mean negative log-likelihood per window and its gradient for each weight array."""
    tape, batch_size = [], tokens.shape[1]
    loss, d_scores, d_transitions = _crf_loss_and_gradients(
        tagger.emissions(tokens, tape), tagger.transitions, tags
    )

    embed_size = len(tagger.embedding)
    states, gates, prev_cells = map(np.stack, zip(*tape))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    cell_tanh = (forget_gate * prev_cells + input_gate * candidate).clip(-1, 1)
    outputs = np.concatenate([output_gate * cell_tanh, states[:, :, -1:]], axis=2)
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_outputs = tagger.readout[:, :, :-1].swapaxes(1, 2) @ d_scores

    # Derivatives of the new cell state (hidden state for the output gate) w.r.t. each gate's input.
    gate_derivs = np.stack(
        [
            _unclipped_mask(2 * input_gate - 1) * candidate / 2,
            _unclipped_mask(2 * forget_gate - 1) * prev_cells / 2,
            _unclipped_mask(2 * output_gate - 1) * cell_tanh / 2,
            _unclipped_mask(candidate) * input_gate,
        ],
        axis=2,
    )
    cell_derivs = output_gate * _unclipped_mask(cell_tanh)
    recurrent_t = tagger.recurrent.swapaxes(1, 2).copy()
    d_gates = gate_derivs.reshape(gates.shape)
    d_states = np.empty_like(states)
    d_cell = d_hidden = 0
    for step in reversed(range(len(states))):
        d_hidden = d_hidden + d_outputs[step]
        d_cell = d_cell + d_hidden * cell_derivs[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_hidden = np.matmul(recurrent_t, d_gates[step], out=d_states[step])[
            :, embed_size:-1
        ]
        d_cell = d_cell * forget_gate[step]

    d_inputs = d_states[:, 0, :embed_size] + d_states[::-1, 1, :embed_size]
    d_embedding = np.array(
        [
            np.bincount(tokens.ravel(), d_inputs[:, n].ravel(), _PADDING + 1)
            for n in range(embed_size)
        ]
    )
    d_recurrent = (d_gates @ states.swapaxes(2, 3)).sum(axis=0)
    d_readout = (d_scores @ outputs.swapaxes(2, 3)).sum(axis=0)
    gradients = (d_embedding, d_recurrent, d_readout, d_transitions)
    return loss / batch_size, [grad / batch_size for grad in gradients]


def _unclipped_mask(values: np.ndarray) -> np.ndarray:
    return np.abs(values) < 1


def _crf_loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF negative log-likelihood and its gradients using scaled forward-backward."""
    scores = emissions - emissions.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    norms = np.empty(tags.shape)
    for step in range(len(exp_scores)):
        unscaled = exp_scores[step] * (
            exp_transitions.T @ alpha[step - 1] if step else 1
        )
        norms[step] = unscaled.sum(axis=0)
        alpha[step] = unscaled / norms[step]
    exp_scores /= norms[:, None]
    for step in reversed(range(1, len(exp_scores))):
        beta[step - 1] = exp_transitions @ (exp_scores[step] * beta[step])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    true_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        alpha[:-1] @ (exp_scores * beta)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(norms).sum()
        - (scores * one_hot).sum()
        - (transitions * true_counts).sum()
    )
    return (
        loss,
        (alpha * beta - one_hot).astype(emissions.dtype),
        expected_counts - true_counts,
    )
