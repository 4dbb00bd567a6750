"""A linear-chain conditional random field, vectorised over batches of sequences.

The model is from Lafferty et al., "Conditional Random Fields" (2001). Tokens are given as token type ids,
and features are defined per type, so they are computed once per type rather than once per token. A tag's
score depends on the features of its token and the surrounding tokens, and on the previous tag.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

_BOUNDARY_FEATURE = "edge"
_FORBIDDEN_SCORE = -1e4
_DECAY_RATE = 0.85


class PackedSequences:
    """Sequences of token type ids in time-major order: all first tokens, then all second tokens, and so on.

    Each time step is sorted by descending sequence length, so its tokens form one contiguous slice, as do
    their predecessors.
    """

    def __init__(self, type_ids: np.ndarray, lengths: np.ndarray):
        length_order = np.argsort(-lengths, kind="stable")
        batch_sizes = np.bincount(lengths)[:0:-1].cumsum()[::-1]
        self.bounds = [0, *batch_sizes.cumsum().tolist()]
        steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        sequence_ids = length_order[
            np.arange(len(type_ids)) - np.array(self.bounds)[steps]
        ]
        self.origins = (lengths.cumsum() - lengths)[sequence_ids] + steps

        # Pad both ends of every sequence with type id -1.
        pad_width = max(map(abs, CONTEXT_OFFSETS))
        padded = np.full(len(type_ids) + pad_width * (len(lengths) + 1), -1)
        positions = self.origins + pad_width * (sequence_ids + 1)
        padded[positions] = type_ids[self.origins]
        self.neighbours = [padded[positions + offset] for offset in CONTEXT_OFFSETS]

    def links(self) -> Iterator[tuple[slice, slice]]:
        """Yield the (previous tokens, current tokens) slices for each time step after the first."""
        for prev_start, start, end in zip(
            self.bounds, self.bounds[1:], self.bounds[2:]
        ):
            yield slice(prev_start, prev_start + end - start), slice(start, end)


@dataclass
class Crf:
    """A CRF with ``weights`` indexed by offset, feature and tag, and a tag-to-tag ``transitions`` matrix.

    Every sequence is treated as if preceded by tag 0.
    """

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        type_features: Sequence[Sequence[str]],
        sequences: PackedSequences,
        tags: np.ndarray,
        allowed_transitions: np.ndarray,
        epochs: int = 80,
        l2_penalty: float = 0.1,
        learning_rate: float = 0.25,
    ) -> "Crf":
        """Maximise the L2-penalised likelihood of ``tags`` with Adam, for a fixed number of ``epochs``.

        ``type_features`` lists the features of each token type, and ``allowed_transitions`` is a boolean
        matrix of the valid tag transitions.
        """
        feature_names = sorted({_BOUNDARY_FEATURE}.union(*type_features))
        weights = np.zeros(
            (len(CONTEXT_OFFSETS), len(feature_names), len(allowed_transitions))
        )
        model = cls(
            {name: index for index, name in enumerate(feature_names)},
            weights,
            np.where(allowed_transitions, 0, _FORBIDDEN_SCORE),
        )
        feature_matrix = model._feature_matrix(type_features)
        tags = tags[sequences.origins]
        observed_counts = np.zeros(allowed_transitions.shape)
        np.add.at(observed_counts[0], tags[: sequences.bounds[1]], 1)
        for prev, curr in sequences.links():
            np.add.at(observed_counts, (tags[prev], tags[curr]), 1)

        neighbours = [
            type_ids % len(feature_matrix) for type_ids in sequences.neighbours
        ]
        moments = [
            np.zeros((2, *weights.shape)),
            np.zeros((2, *allowed_transitions.shape)),
        ]
        for epoch in range(1, epochs + 1):
            errors, expected_counts = model._marginals(
                model._emissions(feature_matrix, sequences), sequences
            )
            errors[tags, np.arange(len(tags))] -= 1
            errors_by_type = [
                [np.bincount(type_ids, row, len(feature_matrix)) for row in errors]
                for type_ids in neighbours
            ]
            gradients = (
                (np.array(errors_by_type) @ feature_matrix).transpose(0, 2, 1)
                + l2_penalty * model.weights,
                (expected_counts - observed_counts + l2_penalty * model.transitions)
                * allowed_transitions,
            )
            for params, gradient, moment in zip(
                (model.weights, model.transitions), gradients, moments
            ):
                moment += (1 - _DECAY_RATE) * (
                    np.stack([gradient, gradient**2]) - moment
                )
                first_moment, second_moment = moment / (1 - _DECAY_RATE**epoch)
                params -= (
                    learning_rate
                    * min(1, 3 * (1 - epoch / epochs))
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-8)
                )
        return model

    def decode(
        self, type_features: Sequence[Sequence[str]], sequences: PackedSequences
    ) -> np.ndarray:
        """Return the most likely tags of all sequences using Viterbi decoding, in the original token order."""
        best_scores = self._emissions(self._feature_matrix(type_features), sequences)
        transitions = self.transitions.astype(best_scores.dtype)
        step_slices = list(sequences.links())
        for prev, curr in step_slices:
            best_scores[:, curr] += (
                best_scores[:, None, prev] + transitions[:, :, None]
            ).max(axis=0)
        # The argmax is only valid for the last token of each sequence. Backtrack to recover the other tags.
        tags = best_scores.argmax(axis=0)
        for prev, curr in reversed(step_slices):
            tags[prev] = (best_scores[:, prev] + transitions[:, tags[curr]]).argmax(
                axis=0
            )
        unpacked_tags = np.empty_like(tags)
        unpacked_tags[sequences.origins] = tags
        return unpacked_tags

    def _feature_matrix(self, type_features: Sequence[Sequence[str]]) -> np.ndarray:
        """Return a multi-hot matrix of each token type's known features. The last row is the padding type."""
        matrix = np.zeros((len(type_features) + 1, len(self.features)), np.float32)
        for row, names in enumerate([*type_features, [_BOUNDARY_FEATURE]]):
            matrix[
                row, [self.features[name] for name in names if name in self.features]
            ] = 1
        return matrix

    def _emissions(
        self, feature_matrix: np.ndarray, sequences: PackedSequences
    ) -> np.ndarray:
        """Return the emission score of every tag (rows) at every token (columns), including start transitions."""
        scores = np.zeros((len(sequences.origins), len(self.transitions)), np.float32)
        for scores_by_type, type_ids in zip(
            feature_matrix @ self.weights.astype(np.float32), sequences.neighbours
        ):
            scores += scores_by_type.take(type_ids, axis=0)
        scores[: sequences.bounds[1]] += self.transitions[0]
        return np.ascontiguousarray(scores.T)

    def _marginals(
        self, emissions: np.ndarray, sequences: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token tag marginals and expected transition counts, using the forward-backward algorithm."""
        emission_factors = np.exp(emissions - emissions.max(axis=0), dtype=float)
        transition_factors = np.exp(self.transitions)
        forward = emission_factors / emission_factors.sum(axis=0)
        backward = np.ones_like(emission_factors)
        step_slices = list(sequences.links())
        expected_counts = np.zeros_like(transition_factors)
        for prev, curr in step_slices:
            forward_message = transition_factors.T @ forward[:, prev]
            emission_factors[:, curr] /= (
                forward_message * emission_factors[:, curr]
            ).sum(axis=0)
            forward[:, curr] = forward_message * emission_factors[:, curr]
        for prev, curr in reversed(step_slices):
            backward_message = emission_factors[:, curr] * backward[:, curr]
            backward[:, prev] = transition_factors @ backward_message
            expected_counts += forward[:, prev] @ backward_message.T
        return forward * backward, expected_counts * transition_factors
