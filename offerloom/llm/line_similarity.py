"""Executor-side functions for line normalisation, SimHash fingerprinting and edit distance."""

from bisect import bisect
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.llm.words import iter_chunks, mix64

# N-gram sizes in characters. Long lines share most short n-grams by chance, so they use longer ones.
GRAM, LONG_GRAM = 6, 12
# The first block switches to long n-grams above this length, and the threshold grows by 15% for each later block.
# Two similar lines therefore use different n-gram sizes in at most one block.
LONG_LINE, LONG_LINE_STEP = 1_500, 1.15
SAMPLES_PER_BLOCK = 5
# Small enough for a batch's hashes to stay in the CPU cache between array operations.
HASH_BATCH_BYTES = 24 * 1024
ANCHOR_CHARS = 12
FEWEST_ROWS_PER_WINDOW = 32
MAX_CACHED_CHARS = 128
# Below FEWEST_LANES pairs or above LONGEST_IN_LANE characters, comparing one pair at a time is faster.
FEWEST_LANES = 16
MOST_LANES = 512
LONGEST_IN_LANE = 2_000
# Up to this length, computing the exact distance in a lane is cheaper than trying a heuristic alignment first.
LONGEST_UNALIGNED = 1_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_VACANT = np.iinfo(np.uint64).max


def normalise(lines: pa.Array) -> pa.Array:
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(lines), r"[^\pL\pM\pN]{2,}|[^\pL\pM\pN ]", " "
    )
    return pc.ascii_trim(pc.replace_substring_regex(cleaned, r"\p{Nd}", "0"), " ")


def simhash(lines: pa.Array, blocks: int, block_bits: int) -> np.ndarray:
    """Compute the SimHash blocks of each normalised line as the bitwise majority of sampled character n-gram hashes.

    If all n-grams contributed, a few edits would flip a few bits in every block. Instead, each block uses its own
    small hash-based sample and is unchanged unless an edit affects one of the sampled n-grams.
    """
    is_long = pc.utf8_length(lines).to_numpy()[
        :, None
    ] > LONG_LINE * LONG_LINE_STEP ** np.arange(blocks)
    samples = _sample_ngram_hashes(lines, GRAM, blocks * SAMPLES_PER_BLOCK)
    if len(rows := np.flatnonzero(is_long[:, 0])):
        long_samples = _sample_ngram_hashes(
            lines.take(rows), LONG_GRAM, blocks * SAMPLES_PER_BLOCK
        )
        samples[rows] = np.where(
            is_long[rows].repeat(SAMPLES_PER_BLOCK, axis=1), long_samples, samples[rows]
        )
    samples += np.arange(blocks * SAMPLES_PER_BLOCK, dtype=np.uint64)
    # Entry i holds the bits that are set in more than i of the samples seen so far.
    count_masks = np.zeros((SAMPLES_PER_BLOCK // 2 + 1, len(lines), blocks), np.uint64)
    for sample_idx in range(SAMPLES_PER_BLOCK):
        hashes = mix64(samples[:, sample_idx::SAMPLES_PER_BLOCK])
        count_masks[1:] |= count_masks[:-1] & hashes
        count_masks[0] |= hashes
    return (count_masks[-1] >> np.uint64(64 - block_bits)).view(np.int64)


def _hash_ngrams(lines: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all short or all long n-grams and the count per line. Lines are padded at both ends."""
    padding = "\0" * LONG_GRAM
    texts = lines.to_numpy(zero_copy_only=False)
    code_points = np.frombuffer(
        padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    counts = np.fromiter(map(len, texts), np.int64) + LONG_GRAM
    half = GRAM // 2
    half_hashes = code_points[: counts.sum() + GRAM + half] * _ODD
    for offset in range(1, half):
        half_hashes += code_points[offset : offset + len(half_hashes)]
        half_hashes *= _ODD
    short_hashes = mix64(
        half_hashes[:-half] * np.uint64(pow(int(_ODD), half, 2**64))
        + half_hashes[half:]
    )
    return (
        short_hashes[:-GRAM]
        if length == GRAM
        else short_hashes[:-GRAM] * _ODD + short_hashes[GRAM:]
    ), counts


def _sample_ngram_hashes(
    lines: pa.Array, ngram_length: int, num_bins: int
) -> np.ndarray:
    """Sample n-grams by one permutation hashing, keeping the minimum hash per bin (Li, Owen and Zhang, 2012).

    Each empty bin is densified by copying the first non-empty bin in its own random probe order. The all-padding
    n-gram hashes to 0, which the subtraction wraps around to the empty-bin sentinel.
    """
    min_hashes = np.full(len(lines) * num_bins, _VACANT, np.uint64)
    for rows in iter_chunks(lines, HASH_BATCH_BYTES):
        hashes, counts = _hash_ngrams(lines[rows], ngram_length)
        bin_ids = (hashes.view(np.int64) >> 16 & 0xFFFF) * num_bins >> 16
        bin_ids += np.repeat(np.arange(rows.start, rows.stop) * num_bins, counts)
        np.minimum.at(min_hashes, bin_ids, hashes - np.uint64(1))

    samples = min_hashes.copy()
    empty_bins = np.flatnonzero(min_hashes == _VACANT)
    bin_ids = empty_bins % num_bins
    for probe_offsets in np.random.default_rng(0).permuted(
        np.indices((num_bins, num_bins))[0], axis=0
    ) - np.arange(num_bins):
        samples[empty_bins] = probed_hashes = min_hashes.take(
            empty_bins + probe_offsets.take(bin_ids)
        )
        still_empty = np.flatnonzero(probed_hashes == _VACANT)
        empty_bins = empty_bins.take(still_empty)
        bin_ids = bin_ids.take(still_empty)
    return samples.reshape(-1, num_bins)


def within_edits(x: str, y: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``.

    A cheap upper bound is checked first, which resolves almost all near duplicates.
    """
    return _edit_distance_upper_bound(x, y) <= limit or _within_edits_banded(
        *_strip_common_affixes(x, y), int(limit)
    )


def within_edits_batch(pairs: Sequence[tuple[str, str, int]]) -> np.ndarray:
    """Evaluate ``within_edits`` for each ``(x, y, limit)`` tuple, batching pairs of similar length."""
    is_match = np.zeros(len(pairs), bool)
    rows_by_length = {}
    for row, (x, y, limit) in enumerate(pairs):
        if (length := max(len(x), len(y))) > LONGEST_IN_LANE:
            is_match[row] = within_edits(x, y, limit)
        elif length > LONGEST_UNALIGNED and _edit_distance_upper_bound(x, y) <= limit:
            is_match[row] = True
        elif abs(len(x) - len(y)) <= limit:
            rows_by_length.setdefault((length**2).bit_length(), []).append(row)
    for length_group in rows_by_length.values():
        for rows in np.array_split(length_group, 1 + len(length_group) // MOST_LANES):
            batch = [pairs[row] for row in rows]
            is_match[rows] = (
                [within_edits(*pair) for pair in batch]
                if len(batch) < FEWEST_LANES
                else _within_edits_packed(batch)
            )
    return is_match


def _within_edits_packed(pairs: Sequence[tuple[str, str, int]]) -> np.ndarray:
    """Check edit limits exactly, packing each pair's diagonal band into a bit lane of one integer (Hyyrö, 2003).

    The diagonal ending at the final cell uses the same bit in every lane, and each lane's top bit absorbs its carry.
    Both lines of a pair get the same padding, which does not change their distance.
    """
    short_lines, long_lines = zip(*(sorted(pair[:2], key=len) for pair in pairs))
    length_diffs, limits = np.array(
        [(abs(len(x) - len(y)), limit) for x, y, limit in pairs]
    ).T
    target_bit = int((limits + length_diffs).max()) // 2
    num_rows = max(1, *map(len, short_lines))
    lane_bytes = max(2, (target_bit + int((limits - length_diffs).max()) // 2 + 9) // 8)
    bits = np.arange(8 * lane_bytes)

    def to_code_points(lines: Sequence[str], length: int) -> np.ndarray:
        return np.array(lines, f"U{length}").view(np.uint32).reshape(len(pairs), length)

    def pack_lanes(mask: np.ndarray) -> int:
        return int.from_bytes(np.packbits(mask, bitorder="little"), "little")

    short_chars = to_code_points(short_lines, num_rows)
    long_chars = to_code_points(
        [
            "\0" * (target_bit - diff) + line
            for diff, line in zip(length_diffs.tolist(), long_lines)
        ],
        num_rows + len(bits),
    )
    band_mask, low_bit_mask = (
        pack_lanes(np.tile(mask, len(pairs))) for mask in (bits < bits[-1], bits == 0)
    )
    h_neg = pack_lanes(bits < (target_bit - length_diffs)[:, None])
    h_pos, zero_cost_steps = h_neg ^ band_mask, 0
    for row in range(num_rows):
        matches = (
            pack_lanes(
                long_chars[:, row : row + len(bits)] == short_chars[:, row, None]
            )
            | h_neg
        )
        diag_zero = ((((matches & h_pos) + h_pos) ^ h_pos) | matches) & band_mask
        v_pos = h_neg | (diag_zero | h_pos) ^ band_mask
        shifted_diag_zero = diag_zero >> 1 & band_mask
        h_pos = h_pos & diag_zero | (shifted_diag_zero | v_pos) ^ band_mask
        h_neg = shifted_diag_zero & v_pos
        zero_cost_steps += diag_zero >> target_bit & low_bit_mask
    counters = zero_cost_steps.to_bytes(len(pairs) * lane_bytes, "little")
    return (
        length_diffs
        + num_rows
        - np.ndarray(len(pairs), "<u2", counters, strides=lane_bytes)
        <= limits
    )


def _edit_distance_upper_bound(x: str, y: str) -> int:
    """Return an upper bound on the edit distance by recursively splitting both lines at a shared substring.

    Segments that cannot be split count as fully replaced.
    """
    short, long = _strip_common_affixes(x, y)
    for split_pos in (
        len(short) * eighths // 8
        for eighths in (4, 3, 5, 2, 6)
        if len(short) >= 2 * ANCHOR_CHARS
    ):
        anchor, expected_pos = short[
            split_pos : split_pos + ANCHOR_CHARS
        ], split_pos * len(long) // len(short)
        candidates = {
            long.find(anchor, expected_pos),
            long.rfind(anchor, 0, expected_pos + len(anchor)),
        } - {-1}
        match_pos = min(
            candidates, key=lambda pos: abs(pos - expected_pos), default=-len(long)
        )
        if abs(match_pos - expected_pos) <= len(long) // 4:
            return _edit_distance_upper_bound(
                short[:split_pos], long[:match_pos]
            ) + _edit_distance_upper_bound(short[split_pos:], long[match_pos:])
    return len(long)


def _within_edits_banded(short: str, long: str, limit: int) -> bool:
    """Check the edit limit exactly, encoding each row of the distance matrix as bit vectors (Myers, 1999).

    Only a window around the diagonals reachable within the limit is computed. Distances never decrease along the
    diagonal ending at the final cell, so the loop exits as soon as that diagonal exceeds the limit (Ukkonen, 1985).
    """
    length_diff = len(long) - len(short)
    slack = (limit - length_diff) // 2
    stride = max(FEWEST_ROWS_PER_WINDOW, limit // 16)
    code_points = np.frombuffer(long.encode("utf-32-le"), np.uint32)
    distance, left, right, left_distance, h_pos, h_neg = length_diff, 0, 0, 0, 0, 0

    @lru_cache(MAX_CACHED_CHARS)
    def get_match_mask(char: str) -> int:
        return int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )

    def distance_at(column: int) -> int:
        prefix_mask = (1 << column - left) - 1
        return (
            left_distance
            + (h_pos & prefix_mask).bit_count()
            - (h_neg & prefix_mask).bit_count()
        )

    for top in range(0, len(short), stride):
        if distance > limit:
            break
        row_chars = short[top : top + stride]
        start = max(0, top - slack)
        stop = min(len(long), top + len(row_chars) + length_diff + slack)
        h_pos |= (1 << stop - right) - 1 << right - left
        left_distance, h_pos, h_neg, left, right = (
            distance_at(start),
            h_pos >> start - left,
            h_neg >> start - left,
            start,
            stop,
        )
        window_mask = (1 << right - left) - 1
        match_masks = {
            char: get_match_mask(char) >> left & window_mask for char in set(row_chars)
        }
        for char in row_chars:
            matches = match_masks[char] | h_neg
            diag_zero = (((matches & h_pos) + h_pos) ^ h_pos) | matches
            v_pos = (h_neg | (diag_zero | h_pos) ^ window_mask) << 1 | 1
            h_pos = (
                (h_pos & diag_zero) << 1 | (diag_zero | v_pos) ^ window_mask
            ) & window_mask
            h_neg = v_pos & diag_zero & window_mask
        left_distance += len(row_chars)
        distance = distance_at(top + len(row_chars) + length_diff)
    return distance <= limit


def _strip_common_affixes(x: str, y: str) -> list[str]:
    """Strip the common prefix and suffix and return both lines, shorter first."""
    for _ in range(2):
        prefix_length = bisect(
            range(1, len(y) + 1), False, key=lambda length: not x.startswith(y[:length])
        )
        x, y = x[prefix_length:][::-1], y[prefix_length:][::-1]
    return sorted((x, y), key=len)
