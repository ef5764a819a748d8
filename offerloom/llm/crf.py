"""Linear-chain conditional random field (Lafferty et al., 2001) computations on one chunk of words.

Arrays have shape (labels, words). All texts are processed as a batch, one word position at a time.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.llm.words import hash_words, offsets, places, rehash, mix64

BUCKETS = 2**17
NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (3, 4)
# Longer texts are split into segments of at most this many words, which are batched and then exchange messages.
PIECE_WORDS = 512


class Features(NamedTuple):
    """Sparse hashed vocabulary features: word ``owners[i]`` has feature ``buckets[i]``, weighted by the word's ``scale``."""

    owners: np.ndarray
    buckets: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array, lexicons: list[pa.Array]) -> "Features":
        """Extract character n-gram, prefix, suffix, whole-word and lexicon membership features."""
        lengths = pc.utf8_length(vocabulary).to_numpy() + 2
        padded_text = "".join(
            f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        char_word_ids = np.repeat(np.arange(len(lengths)), lengths)
        char_positions = places(lengths)
        remaining = lengths[char_word_ids] - char_positions

        features = [(np.arange(len(vocabulary)), hash_words(vocabulary))]
        ngram_hashes = np.zeros_like(code_points)
        for size in range(1, max(AFFIX_LENGTHS) + 2):
            ngram_hashes = mix64(ngram_hashes + np.roll(code_points, 1 - size))
            # Words are padded with spaces, so an affix is the n-gram at either end, including the space.
            mask = (remaining >= size) & (
                size in NGRAM_LENGTHS or (char_positions == 0) | (remaining == size)
            )
            features.append((char_word_ids[mask], ngram_hashes[mask]))
        for lexicon_index, lexicon in enumerate(lexicons):
            matched_ids = np.flatnonzero(
                pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False)
            )
            features.append(
                (
                    matched_ids,
                    rehash(np.zeros(len(matched_ids), np.uint64), lexicon_index),
                )
            )

        word_ids, hashes = map(np.concatenate, zip(*features))
        scale = np.bincount(word_ids, minlength=len(vocabulary)) ** -0.5
        return cls(word_ids, (hashes & np.uint64(BUCKETS - 1)).view(np.int64), scale)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score for each label and word."""
        return (
            np.array(
                [
                    np.bincount(self.owners, row[self.buckets], len(self.scale))
                    for row in weights
                ]
            )
            * self.scale
        )

    def gradient(self, score_gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active buckets and their weight gradients, given the gradient with respect to the word scores."""
        active_buckets, columns = np.unique(self.buckets, return_inverse=True)
        return active_buckets, np.array(
            [
                np.bincount(columns, row[self.owners])
                for row in score_gradient * self.scale
            ]
        )


def forward_backward(
    scores: np.ndarray, word_counts: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and expected transition counts for texts of ``word_counts`` words."""
    emissions = np.exp(scores - scores.max(axis=0))
    transition_matrix = np.exp(transitions - transitions.max())
    text_starts = offsets(word_counts)[:-1][word_counts > 0]
    forward = _compute_forward_probabilities(
        emissions, word_counts, transition_matrix.T
    )
    backward = _compute_forward_probabilities(
        emissions[:, ::-1], word_counts[::-1], transition_matrix
    )[:, ::-1]

    marginals = np.roll(transition_matrix.T @ forward, 1, axis=1)
    marginals[:, text_starts] = 1
    marginals *= backward
    normalizers = marginals.sum(axis=0)
    marginals /= normalizers
    backward = backward / normalizers
    backward[:, text_starts] = 0
    return marginals, forward[:, :-1] @ backward[:, 1:].T * transition_matrix


def _compute_forward_probabilities(
    emissions: np.ndarray, word_counts: np.ndarray, transition_matrix: np.ndarray
) -> np.ndarray:
    """Return each word's label probabilities, conditioned on its text up to and including that word.

    The segments of a text are first computed independently. Each then receives the last message of the previous segment
    and is recomputed for as long as its values change, until convergence. This is equivalent to one sequential pass.
    """
    n_segments = -(-word_counts // PIECE_WORDS)
    segment_lengths = (
        np.repeat(word_counts, n_segments) + places(n_segments)
    ) // np.repeat(n_segments, n_segments)
    # Use a time-major layout: order words by position in their segment, then by descending segment length.
    ranks = np.argsort(np.argsort(-segment_lengths, kind="stable"))
    steps = places(segment_lengths)
    step_offsets = offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(ranks, segment_lengths)
    beliefs = np.empty(emissions.shape)
    beliefs[:, packed_indices] = emissions / emissions.sum(axis=0)
    for prev_start, start, stop in zip(
        *(step_offsets[shift:].tolist() for shift in range(3))
    ):
        updated = (
            transition_matrix @ beliefs[:, prev_start : prev_start + stop - start]
        ) * beliefs[:, start:stop]
        beliefs[:, start:stop] = updated / updated.sum(axis=0)
    beliefs = beliefs.take(packed_indices, axis=1)

    has_predecessor = np.append(places(word_counts) > 0, False)
    stale = offsets(segment_lengths)[:-1]
    while len(stale := stale[has_predecessor[stale]]):
        updated = (transition_matrix @ beliefs[:, stale - 1]) * emissions[:, stale]
        updated /= updated.sum(axis=0)
        has_changed = (np.abs(updated - beliefs[:, stale]) > 1e-14 * updated).any(
            axis=0
        )
        beliefs[:, stale] = updated
        stale = stale[has_changed] + 1
    return beliefs
