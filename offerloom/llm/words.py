"""Tokenise Arrow batches of text into words, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1024 * 1024
PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with roughly ``chunk_bytes`` bytes of text each. A text is never split across chunks."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // chunk_bytes
    )
    boundaries = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return (
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(texts)])
    )


def map_chunks(
    function: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    return pa.concat_arrays(
        [function(texts[row_slice]) for row_slice in iter_chunks(texts, chunk_bytes)]
    )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning all tokens in order and the token count per text (0 for null)."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_nonempty = pc.not_equal(tokens, "")
    counts = np.bincount(
        token_lists.value_parent_indices().filter(is_nonempty).to_numpy(),
        minlength=len(texts),
    )
    return tokens.filter(is_nonempty), counts


class Words(NamedTuple):
    """Dictionary-encoded words in reading order: ``codes`` into a ``vocabulary``, plus word ``counts`` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenise texts into lowercase sequences of Unicode letters, keeping combining marks."""
        tokens, counts = split_on_whitespace(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
        )
        encoded = tokens.dictionary_encode()
        words = cls(encoded.dictionary, encoded.indices.to_numpy(), counts)
        has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
            zero_copy_only=False
        )[words.codes]
        counts = np.bincount(words.rows()[has_letter], minlength=len(texts))
        return cls(words.vocabulary, words.codes[has_letter], counts)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the lengths of consecutive segments."""
    return np.arange(lengths.sum()) - np.repeat(offsets(lengths)[:-1], lengths)


def as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word.

    Words of up to 16 bytes (nearly all) are each read as two integers and hashed in a vectorised fast path.
    """
    words = words.cast(pa.large_binary())
    _, byte_offsets, data = words.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(words) + 1, 8 * words.offset
    )
    starts = byte_offsets[:-1]
    lengths = np.diff(byte_offsets)
    data = bytes(data or b"") + bytes(16)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    hashes = mix64(np.arange(17, dtype=np.uint64)).take(lengths, mode="clip")
    for block_offset in (0, 8):
        hashes = mix64(
            hashes
            + (
                uint64_view[starts + block_offset]
                & PREFIX_MASKS.take(lengths - block_offset, mode="clip")
            )
        )
    long_word_indices = np.flatnonzero(lengths > 16)
    hashes[long_word_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.take(long_word_indices))),
        np.uint64,
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def rehash(values: np.ndarray, seed: int) -> np.ndarray:
    """Rehash the values, producing different hashes for each ``seed``."""
    return mix64(values ^ np.uint64(xxhash.xxh3_64_intdigest(b"", seed)))
