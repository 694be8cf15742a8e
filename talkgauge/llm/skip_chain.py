"""A skip-chain conditional random field over the tokens of each text (Sutton and McCallum, 2004).

The variables are capitalised words, numbers, and tokens inside pattern-matched spans; all other tokens
are fixed to the outside label. *Chain* edges connect adjacent variables. *Skip* edges connect all
variables in a text with the same stem through one shared node, regardless of their count or distance.
A stem is the case-folded prefix of a word or the last digits of a number. The shared node sends each
mention the maximum evidence among the other mentions rather than the sum, so repeats without context
cannot dilute or outweigh a strong cue. Edges of the same type share their potentials. The graph has
cycles, so marginals are estimated by loopy belief propagation, run on each text until convergence.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talkgauge.llm import batches

# A text has converged when an iteration changes none of its messages by more than this, in log odds.
# Gradient steps need less precision than prediction.
_TOLERANCE, _GRADIENT_TOLERANCE = 1e-3, 0.05
_ITERATIONS_PER_HALVING = 5

_LOWER, _CAPITAL, _DIGIT = 1, 2, 3
_STEM_LETTERS, _LAST_DIGITS = 6, 4
# Six chain edge types (word-word, mixed, number-number; each with a 1- or 2-character gap), then two skip types.
_WORD_SKIP, _N_EDGE_TYPES = 6, 8
_MIN_FEATURE_COUNT = 10
_FALSE_POSITIVE_COST = 0.5


class Alphabet(NamedTuple):
    """Lookup tables for the character class and lower-case form of each Basic Multilingual Plane code point."""

    classes: np.ndarray
    folded: np.ndarray

    @classmethod
    def basic(cls) -> "Alphabet":
        """Build the tables from Python's Unicode database."""
        characters = list(map(chr, range(2**16)))
        classes = [
            (
                _DIGIT
                if c.isdecimal()
                else _CAPITAL if c.isupper() else _LOWER * c.isalpha()
            )
            for c in characters
        ]
        return cls(
            np.array(classes, np.uint8),
            np.array([ord(c.lower()[0]) for c in characters], np.uint16),
        )


class RepeatedMentions(NamedTuple):
    """The variables that share a stem with another variable in the same text, sorted by ``stems``."""

    nodes: np.ndarray = np.zeros(0, np.int64)
    stems: np.ndarray = np.zeros(0, np.int64)


class TokenGraph(NamedTuple):
    """The variables of a batch of texts, their hashed ``features``, and the edges between them.

    ``edge_types`` holds the types of the chain ``edges``, followed by those of the skip edges in ``repeats``.
    """

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_known: np.ndarray
    is_chained: np.ndarray
    features: np.ndarray
    edges: np.ndarray
    repeats: RepeatedMentions
    edge_types: np.ndarray


def _span_labels_at(
    positions: np.ndarray,
    spans: pa.Array,
    text_starts: np.ndarray,
    kinds: tuple[str, ...],
) -> np.ndarray:
    """Map sorted positions in the concatenated texts to the 1-based index of the covering span's kind, or 0."""
    flat_spans = spans.flatten()
    text_offsets = np.repeat(
        text_starts[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (
        np.searchsorted(positions, text_offsets + flat_spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    kind_indices = pc.index_in(
        flat_spans.field("kind"), value_set=pa.array(kinds, pa.string())
    )
    span_labels = kind_indices.fill_null(-1).to_numpy() + 1
    labels = np.zeros(len(positions), np.int64)
    labels[batches.concat_ranges(start, end - start)] = np.repeat(
        span_labels, end - start
    )
    return labels


def build_token_graph(
    texts: pa.Array,
    known_spans: pa.Array,
    known_kinds: tuple[str, ...],
    alphabet: Alphabet,
) -> TokenGraph:
    """Build the token graph for a batch of texts, given each text's pattern-matched ``known_spans``."""
    strings = texts.fill_null("").to_pylist()
    n_code_points = np.array([len(string) + 1 for string in strings], np.int64)
    text_starts = batches.counts_to_offsets(n_code_points)
    code_points = np.frombuffer(
        ("\n".join(strings) + "\n").encode("utf-32-le"), np.uint32
    )
    classes = alphabet.classes.take(code_points, mode="clip")
    folded = alphabet.folded.take(code_points, mode="clip")
    starts, lengths = batches.runs(classes > 0)
    ends = starts + lengths
    first_class = classes[starts]
    text_ids = batches.segment_ids(batches.count_per_segment(starts, n_code_points))
    known_labels = _span_labels_at(starts, known_spans, text_starts, known_kinds)

    stem_lengths = np.minimum(
        lengths, np.where(first_class == _DIGIT, _LAST_DIGITS, _STEM_LETTERS)
    )
    stem_starts = np.where(first_class == _DIGIT, ends - stem_lengths, starts)
    stems = batches.span_hashes(
        folded.view(np.uint8), 2 * stem_starts, 2 * stem_lengths
    )
    is_lowercase_word = (first_class == _LOWER) & (known_labels == 0)
    stem_keys = stems + batches.hash_integers(np.arange(len(strings)))[text_ids]
    token_idx = np.flatnonzero(~is_lowercase_word)
    lowercase_keys = np.append(
        np.sort(stem_keys[is_lowercase_word]), np.iinfo(np.uint64).max
    )
    has_lowercase_form = (
        lowercase_keys[np.searchsorted(lowercase_keys, stem_keys[token_idx])]
        == stem_keys[token_idx]
    )

    def lag(values: np.ndarray, offset: int) -> np.ndarray:
        lagged_idx = np.maximum(token_idx - offset, 0)
        return values[lagged_idx] * (
            (token_idx >= offset) & (text_ids[lagged_idx] == text_ids[token_idx])
        )

    token_class = first_class[token_idx]
    is_number = first_class[token_idx] == _DIGIT
    previous_end = lag(ends, 1)
    gap_length = np.where(
        previous_end > 0, np.minimum(starts[token_idx] - previous_end, 3), 3
    )
    gap_first = np.where(previous_end > 0, code_points[previous_end], ord("\n"))
    gap_last = code_points[starts[token_idx] - 1]
    feature_templates = (
        (),
        (
            classes[starts[token_idx] + 1],
            np.minimum(lengths[token_idx], np.where(is_number, 12, 3)),
        ),
        (gap_first, gap_last),
        (lag(stems, 1), gap_first, gap_last),
        (lag(stems, 1), lag(stems, 2), gap_first),
        (known_labels[token_idx], has_lowercase_form),
        (
            known_labels[token_idx],
            gap_last,
            code_points[ends[token_idx]] * (known_labels[token_idx] > 0),
        ),
    )
    features = np.stack(
        [
            batches.combine_hashes(4 * i + token_class, *parts)
            for i, parts in enumerate(feature_templates)
        ]
    )

    is_chained = (
        (np.diff(token_idx, prepend=-2) == 1)
        & (gap_length < 3)
        & (gap_last != ord("\n"))
    )
    is_chained &= known_labels[token_idx] == lag(known_labels, 1)
    chained = np.flatnonzero(is_chained)
    chain_types = 2 * (is_number[chained - 1].astype(int) + is_number[chained]) + (
        gap_length[chained] > 1
    )
    skip_candidates = np.flatnonzero(
        lengths[token_idx] >= np.where(is_number, _LAST_DIGITS, 2)
    )
    skip_candidates = skip_candidates[
        np.argsort(stem_keys[token_idx[skip_candidates]], kind="stable")
    ]
    n_mentions = np.unique(stem_keys[token_idx[skip_candidates]], return_counts=True)[1]
    is_repeated = n_mentions > 1
    repeats = RepeatedMentions(
        skip_candidates[np.repeat(is_repeated, n_mentions)],
        batches.segment_ids(n_mentions[is_repeated]),
    )
    edges = np.stack([chained - 1, chained])
    is_known = known_labels[token_idx] > 0
    edge_types = np.append(chain_types, _WORD_SKIP + is_number[repeats.nodes])
    return TokenGraph(
        text_starts,
        starts[token_idx],
        ends[token_idx],
        is_known,
        is_chained,
        features,
        edges,
        repeats,
        edge_types,
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _max_other_log_odds(scores: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """Return, per label and mention, the maximum log odds against label 0 over the stem's other mentions."""
    group_starts = np.flatnonzero(np.diff(stems, prepend=-1))
    group_sizes = np.diff(group_starts, append=len(stems))

    def reduce_by_stem(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reduction.reduceat(values, group_starts, axis=1).repeat(
            group_sizes, axis=1
        )

    log_odds = scores - scores[0]
    group_max = reduce_by_stem(np.maximum, log_odds)
    is_unique_max = (log_odds == group_max) & (
        reduce_by_stem(np.add, log_odds == group_max) == 1
    )
    return np.where(
        is_unique_max,
        reduce_by_stem(np.maximum, np.where(is_unique_max, -np.inf, log_odds)),
        group_max,
    )


def propagate_beliefs(
    unary: np.ndarray,
    edges: np.ndarray,
    potentials: np.ndarray,
    repeats: RepeatedMentions = RepeatedMentions(),
    text_ids: np.ndarray | None = None,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Run loopy belief propagation and return node (label, node) and edge (label, label, edge) marginals.

    ``unary`` is in log space. ``potentials`` is in linear space and covers ``edges``, then ``repeats``.
    For a skip edge, the result is the distribution of the shared node's label given the mention's label.

    ``text_ids`` maps each node to its text. Each text is iterated until it converges and is then frozen,
    so its result is independent of the rest of the batch. There is no iteration limit: a message that keeps
    reversing direction is damped with ever smaller steps, which prevents endless oscillation.
    """
    text_ids = np.zeros(unary.shape[1], np.int64) if text_ids is None else text_ids
    (tails, heads), n_edges = edges, edges.shape[1]
    chain, skip = np.split(potentials, [n_edges], axis=2)
    # Message order: to heads, to tails, then to repeats. Each sender excludes the reverse message it received.
    message_potentials = np.concatenate([chain, chain.swapaxes(0, 1), skip], axis=2)
    senders = np.hstack([tails, heads, repeats.nodes])
    receivers = np.hstack([heads, tails, repeats.nodes])
    all_ids = active_ids = np.arange(len(senders))
    reverse_ids = np.append(
        np.roll(all_ids[: 2 * n_edges], n_edges), all_ids[2 * n_edges :]
    )
    belief, (messages, directions, reversals) = unary.copy(), np.zeros(
        (3, len(unary), len(senders))
    )

    def compute_sender_beliefs(message_ids: np.ndarray) -> np.ndarray:
        scores = belief.take(senders[message_ids], axis=1) - messages.take(
            reverse_ids[message_ids], axis=1
        )
        skip_slice = slice(np.searchsorted(message_ids, 2 * n_edges), None)
        stems = repeats.stems[message_ids[skip_slice] - 2 * n_edges]
        scores[:, skip_slice] = _max_other_log_odds(scores[:, skip_slice], stems)
        return _softmax(scores)

    while len(active_ids):
        new_messages = np.log(
            np.einsum(
                "ae,abe->be", compute_sender_beliefs(active_ids), message_potentials
            )
        )
        residuals = new_messages - new_messages[0] - messages.take(active_ids, axis=1)
        exceeds_tolerance = np.abs(residuals) > tolerance
        reversals += exceeds_tolerance & (residuals * directions < 0)
        np.copyto(directions, residuals, where=exceeds_tolerance)
        updates = residuals * np.exp2(-np.floor(reversals / _ITERATIONS_PER_HALVING))
        targets = receivers[active_ids]
        for label in range(1, len(unary)):
            np.add.at(messages[label], active_ids, updates[label])
            np.add.at(belief[label], targets, updates[label])
        target_text_ids = text_ids[targets]
        unconverged = np.flatnonzero(
            np.bincount(target_text_ids, np.abs(updates).max(axis=0) > tolerance)[
                target_text_ids
            ]
        )
        if len(unconverged) < len(active_ids):
            active_ids = active_ids[unconverged]
            message_potentials = message_potentials.take(unconverged, axis=2)
            directions = directions.take(unconverged, axis=1)
            reversals = reversals.take(unconverged, axis=1)

    from_tails, from_heads, from_others = np.split(
        compute_sender_beliefs(all_ids), [n_edges, 2 * n_edges], axis=1
    )
    joint = from_tails[:, None] * chain * from_heads[None]
    conditional = from_others[:, None] * skip
    return _softmax(belief), np.dstack(
        [joint / joint.sum(axis=(0, 1)), conditional / conditional.sum(axis=0)]
    )


@dataclass(frozen=True)
class SkipChainModel:
    """CRF weights: per label for the sorted ``feature_hashes``, and per label pair for each edge type.

    Label 0 is outside any entity, and label ``n`` is ``kinds[n - 1]``.
    """

    kinds: tuple[str, ...]
    feature_hashes: np.ndarray
    feature_weights: np.ndarray
    edge_weights: np.ndarray

    def slots(self, graph: TokenGraph) -> np.ndarray:
        """Return each feature's index into the weights. Unknown features share the last slot."""
        positions = np.searchsorted(self.feature_hashes, graph.features)
        return np.where(
            np.append(self.feature_hashes, np.uint64(0))[positions] == graph.features,
            positions,
            len(self.feature_hashes),
        )

    def marginals(
        self,
        graph: TokenGraph,
        slots: np.ndarray,
        cost=0.0,
        tolerance: float = _TOLERANCE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute marginals with :func:`propagate_beliefs`, adding ``cost`` to the (label, node) scores."""
        unary = self.feature_weights.take(slots, axis=1).sum(axis=1) + cost
        potentials = np.exp(self.edge_weights).take(graph.edge_types, axis=2)
        text_ids = np.searchsorted(graph.text_starts, graph.starts, side="right")
        return propagate_beliefs(
            unary, graph.edges, potentials, graph.repeats, text_ids, tolerance
        )

    def spans(self, graph: TokenGraph) -> pa.Array:
        """Return each text's runs of chained tokens with the same predicted entity label, excluding known spans."""
        labels = (
            self.marginals(graph, self.slots(graph))[0].argmax(axis=0) * ~graph.is_known
        )
        is_continuation = graph.is_chained & (labels == np.roll(labels, 1))
        first = np.flatnonzero((labels > 0) & ~is_continuation)
        last = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        offsets = np.searchsorted(graph.starts[first], graph.text_starts)
        text_offsets = np.repeat(graph.text_starts[:-1], np.diff(offsets))
        start, end = (
            pa.array(positions - text_offsets, pa.int32())
            for positions in (graph.starts[first], graph.ends[last])
        )
        kind = pa.array(self.kinds, pa.string()).take(labels[first] - 1)
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays([kind, start, end], ["kind", "start", "end"]),
        )


def fit_skip_chain(
    graph: TokenGraph, gold_spans: pa.Array, steps: int = 150, l1_penalty: float = 0.3
) -> SkipChainModel:
    """Fit a model to ``gold_spans`` by maximum likelihood, using Adam and belief-propagation marginals.

    The ``l1_penalty`` suppresses the weights of words that preceded an entity only by chance.
    A softmax-margin loss (Gimpel and Smith, 2010) requires non-entity tokens to be classified with a
    margin. Without it, agreement among many repeats of a word could outweigh the lack of any evidence.
    """
    kinds = tuple(
        sorted(gold_spans.flatten().field("kind").drop_null().unique().to_pylist())
    )
    n_labels = len(kinds) + 1
    hashes, counts = batches.value_counts(graph.features)
    hashes = hashes[counts >= _MIN_FEATURE_COUNT]
    model = SkipChainModel(
        kinds,
        hashes,
        np.zeros((n_labels, len(hashes) + 1)),
        np.zeros((n_labels, n_labels, _N_EDGE_TYPES)),
    )
    slots = model.slots(graph)
    edge_type_one_hot = np.eye(_N_EDGE_TYPES)[graph.edge_types]
    gold_nodes = np.eye(n_labels)[
        :, _span_labels_at(graph.starts, gold_spans, graph.text_starts, kinds)
    ]
    gold_pairs = (
        gold_nodes[:, None, graph.edges[0]] * gold_nodes[None, :, graph.edges[1]]
    )
    cost = _FALSE_POSITIVE_COST * np.outer(np.arange(n_labels) > 0, gold_nodes[0])

    parameters = model.feature_weights, model.edge_weights
    moments = [np.zeros((2, *weights.shape)) for weights in parameters]
    for step in range(steps):
        expected_nodes, expected_pairs = model.marginals(
            graph, slots, cost, _GRADIENT_TOLERANCE
        )
        feature_grads = [
            np.bincount(slots.ravel(), np.tile(row, len(slots)), len(hashes) + 1)
            for row in gold_nodes - expected_nodes
        ]
        chain_marginals, skip_conditionals = np.split(
            expected_pairs, [gold_pairs.shape[2]], axis=2
        )
        edge_grads = np.dstack(
            [
                gold_pairs - chain_marginals,
                skip_conditionals
                * (gold_nodes - expected_nodes)[:, graph.repeats.nodes],
            ]
        )
        likelihood_grads = feature_grads, edge_grads @ edge_type_one_hot
        for weights, likelihood_grad, (first_moment, second_moment) in zip(
            parameters, likelihood_grads, moments
        ):
            gradient = likelihood_grad - l1_penalty * np.sign(weights)
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            weights += (
                0.4
                * (1 - step / steps) ** 2
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
    return model
