"""A semi-Markov conditional random field over the segments of a line (Sarawagi and Cohen, 2004).

A segmentation splits the line into entities and single non-entity tokens. Its score is the sum of
the entities' feature weights, plus a transition weight for each pair of adjacent entities. Dynamic
programming finds the best segmentation, so boundaries and kinds are predicted jointly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np

from nightrate.llm.pii.patterns import Span
from nightrate.llm.pii.segments import TokenizedLine

_LOG_ZERO = -1e9
_SEGMENT_BATCH_SIZE = 4096


class Entity(NamedTuple):
    """A candidate segment labelled with a kind and scored by the sum of its feature weights."""

    first: int
    stop: int
    kind: int
    score: float


class Lattice(NamedTuple):
    """Training candidates for one line. `truth` holds their gold labels, or -1 for non-entities."""

    firsts: np.ndarray
    stops: np.ndarray
    features: np.ndarray
    truth: np.ndarray


@dataclass(frozen=True)
class SpanModel:
    """Semi-Markov CRF. `weights` is a feature-by-kind matrix; row 0 is for unknown features."""

    kinds: tuple[str, ...]
    vocabulary: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, lines: Sequence[tuple[str, Sequence[Span]]], n_epochs: int = 4
    ) -> Self:
        """Maximise the likelihood of the annotated lines with mini-batch AdaGrad.

        A line is skipped if any of its annotations is not a candidate or overlaps another.
        """
        kinds = tuple(sorted({span.kind for _, spans in lines for span in spans}))
        vocabulary: dict[str, int] = {}
        maybe_lattices = (
            _build_lattice(TokenizedLine(text), spans, kinds, vocabulary)
            for text, spans in lines
        )
        lattices = [lattice for lattice in maybe_lattices if lattice is not None]
        weights = np.zeros((len(vocabulary) + 1, len(kinds)))
        transitions = np.zeros((len(kinds), len(kinds)))
        weight_accum = np.full_like(weights, 0.1)
        transition_accum = np.full_like(transitions, 0.1)

        rng = np.random.default_rng(0)
        for _ in range(n_epochs if kinds else 0):
            for batch_indices in batched(rng.permutation(len(lattices)), 32):
                batch = [lattices[idx] for idx in batch_indices]
                _, active_rows, grad_weights, grad_transitions = log_likelihood(
                    batch, weights, transitions
                )
                weight_accum[active_rows] += grad_weights**2
                weights[active_rows] += (
                    0.5 * grad_weights / np.sqrt(weight_accum[active_rows])
                )
                transition_accum += grad_transitions**2
                transitions += 0.5 * grad_transitions / np.sqrt(transition_accum)

        # Prune near-zero weights: most features only ever occur on very unlikely candidates.
        keep_mask = np.abs(weights).max(axis=1, initial=0) >= 0.02
        selected_features = [
            feature for feature, row in vocabulary.items() if keep_mask[row]
        ]
        rows = [0, *(vocabulary[feature] for feature in selected_features)]
        pruned_vocabulary = {
            feature: row for row, feature in enumerate(selected_features, 1)
        }
        return cls(
            kinds, pruned_vocabulary, weights[rows].astype(np.float32), transitions
        )

    def find(self, text: str) -> list[Span]:
        """Return the entity spans in the highest-scoring segmentation of one line."""
        line = TokenizedLine(text)
        # Entities scoring below this are safe to prune: their two transitions cannot make up for it.
        min_score = -2 * self.transitions.max(initial=0)
        entities = []
        for segments in batched(line.segments(), _SEGMENT_BATCH_SIZE):
            rows = [
                [self.vocabulary.get(name, 0) for name in seg.features]
                for seg in segments
            ]
            scores = self.weights[np.array(rows)].sum(axis=1)
            entities += [
                Entity(segments[idx].first, segments[idx].stop, kind, scores[idx, kind])
                for idx, kind in np.argwhere(scores > min_score).tolist()
            ]
        return [
            Span(
                self.kinds[entity.kind],
                line.starts[entity.first],
                line.ends[entity.stop - 1],
            )
            for entity in viterbi_decode(entities, self.transitions)
        ]


def viterbi_decode(entities: Iterable[Entity], transitions: np.ndarray) -> list[Entity]:
    """Return the non-overlapping entities with the highest total score (semi-Markov Viterbi)."""
    # A path is (total score, last entity, backpointer to the previous path).
    paths_by_stop: dict[int, dict[int, tuple]] = {}
    best_nonadjacent = (0.0, None, None)
    for entity in sorted(entities):
        for stop in [stop for stop in paths_by_stop if stop < entity.first]:
            best_nonadjacent = max(
                best_nonadjacent,
                *paths_by_stop.pop(stop).values(),
                key=lambda path: path[0],
            )
        adjacent_paths = paths_by_stop.get(entity.first, {}).items()
        prefix_score, prev_path = max(
            [(best_nonadjacent[0], best_nonadjacent)]
            + [
                (path[0] + transitions[kind, entity.kind], path)
                for kind, path in adjacent_paths
            ],
            key=lambda candidate: candidate[0],
        )
        best_by_kind = paths_by_stop.setdefault(entity.stop, {})
        if (
            entity.kind not in best_by_kind
            or prefix_score + entity.score > best_by_kind[entity.kind][0]
        ):
            best_by_kind[entity.kind] = (prefix_score + entity.score, entity, prev_path)

    final_paths = [path for paths in paths_by_stop.values() for path in paths.values()]
    _, entity, prev_path = max(
        [best_nonadjacent, *final_paths], key=lambda path: path[0]
    )
    decoded = []
    while entity is not None:
        decoded.append(entity)
        _, entity, prev_path = prev_path
    return decoded[::-1]


def log_likelihood(
    lattices: Sequence[Lattice], weights: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the log-likelihood, active feature rows, their gradient and the transition gradient.

    The forward-backward pass is vectorised over all lines. The last label is "outside".
    """
    starts, stops, features, labels = map(np.concatenate, zip(*lattices))
    line_ids = np.repeat(
        np.arange(len(lattices)), [len(lattice.firsts) for lattice in lattices]
    )
    n_kinds, end = len(transitions), stops.max()
    scores = weights[features].sum(axis=1)
    factors = np.exp(np.pad(transitions, (0, 1)))

    # Forward pass: sum paths to each position, by last label (alpha) or next label (alpha_next).
    alpha, alpha_next, beta_next, beta = np.full(
        (4, end + 1, len(lattices), n_kinds + 1), _LOG_ZERO
    )
    alpha[0, :, -1] = 0
    for position in range(end):
        alpha_next[position] = _log_matmul(alpha[position], factors)
        alpha[position + 1, :, -1] = alpha_next[position, :, -1]
        seg_ids = np.flatnonzero(stops == position + 1)
        path_scores = (
            alpha_next[starts[seg_ids], line_ids[seg_ids], :-1] + scores[seg_ids]
        )
        np.logaddexp.at(alpha[position + 1, :, :-1], line_ids[seg_ids], path_scores)
    # Backward pass: sum paths from each position, by next label (beta_next) or previous (beta).
    beta[end] = 0
    for position in reversed(range(end)):
        beta_next[position, :, -1] = beta[position + 1, :, -1]
        seg_ids = np.flatnonzero(starts == position)
        path_scores = scores[seg_ids] + beta[stops[seg_ids], line_ids[seg_ids], :-1]
        np.logaddexp.at(beta_next[position, :, :-1], line_ids[seg_ids], path_scores)
        beta[position] = _log_matmul(beta_next[position], factors.T)
    log_z = beta[0, :, -1]

    segment_log_mass = (
        alpha_next[starts, line_ids, :-1] + scores + beta[stops, line_ids, :-1]
    )
    grad_scores = -np.exp(segment_log_mass - log_z[line_ids, None])
    transition_log_mass = (
        alpha[:, :, :-1, None] + transitions + beta_next[:, :, None, :-1]
    )
    grad_transitions = -np.exp(transition_log_mass - log_z[:, None, None]).sum(
        axis=(0, 1)
    )

    gold = np.flatnonzero(labels >= 0)
    is_adjacent = (line_ids[gold[1:]] == line_ids[gold[:-1]]) & (
        starts[gold[1:]] == stops[gold[:-1]]
    )
    gold_pairs = labels[gold[:-1]][is_adjacent], labels[gold[1:]][is_adjacent]
    grad_scores[gold, labels[gold]] += 1
    np.add.at(grad_transitions, gold_pairs, 1)
    gold_score = scores[gold, labels[gold]].sum() + transitions[gold_pairs].sum()

    active_rows, inverse = np.unique(features.ravel(), return_inverse=True)
    grad_weights = np.column_stack(
        [
            np.bincount(inverse, np.repeat(column, features.shape[1]))
            for column in grad_scores.T
        ]
    )
    return gold_score - log_z.sum(), active_rows, grad_weights, grad_transitions


def _log_matmul(log_values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    row_max = log_values.max(axis=1, keepdims=True)
    return row_max + np.log(np.exp(log_values - row_max) @ factors)


def _build_lattice(
    line: TokenizedLine,
    spans: Sequence[Span],
    kinds: Sequence[str],
    vocabulary: dict[str, int],
) -> Lattice | None:
    """Build a line's lattice and add new features to `vocabulary`, or return None if unusable."""
    segments = list(line.segments())
    label_by_range = {(span.start, span.end): kinds.index(span.kind) for span in spans}
    char_ranges = [
        (line.starts[seg.first], line.ends[seg.stop - 1]) for seg in segments
    ]
    bounds = [bound for char_range in sorted(label_by_range) for bound in char_range]
    if (
        not segments
        or not label_by_range.keys() <= set(char_ranges)
        or bounds != sorted(bounds)
    ):
        return None
    features = [
        [vocabulary.setdefault(name, len(vocabulary) + 1) for name in seg.features]
        for seg in segments
    ]
    # Skip positions where no candidate starts or ends; only the order of the boundaries matters.
    _, boundary_ranks = np.unique([seg[:2] for seg in segments], return_inverse=True)
    starts, stops = boundary_ranks.reshape(-1, 2).T
    labels = np.array(
        [label_by_range.get(char_range, -1) for char_range in char_ranges]
    )
    return Lattice(starts, stops, np.array(features, np.int32), labels)
