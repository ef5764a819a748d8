"""Line deduplication against comparing every pair of lines."""

import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm import line_dedup, line_similarity
from offerloom.llm.frames import Workspace
from offerloom.llm.line_dedup import LineMatchConfig, dedup_lines
from offerloom.llm.line_similarity import within_edits_batch, simhash, within_edits
from tests.llm.made_up import (
    replace_words,
    generate_text,
    smallest_reachable,
    table,
    with_conflicting_columns,
)


def edit_distance(x: str, y: str) -> int:
    row = np.arange(len(y) + 1)
    steps = np.arange(len(y) + 1)
    letters = np.array(list(y))
    for done, letter in enumerate(x, 1):
        row = np.concatenate(
            [[done], np.minimum(row[1:] + 1, row[:-1] + (letters != letter))]
        )
        row = np.minimum.accumulate(row - steps) + steps
    return row[-1]


def with_typos(line: str, count: int, seed: int) -> str:
    letters = list(line)
    for place in random.Random(seed).sample(range(len(line)), count):
        letters[place] = "é"
    return "".join(letters)


def brute_force(texts: list[str], match: LineMatchConfig | None = None) -> list[str]:
    """Lines link by edit similarity alone or, given a ``match``, only if their fingerprints meet too."""
    lines = [(n, line) for n, text in enumerate(texts) for line in text.split("\n")]
    forms = [
        " ".join(re.findall(r"[^\W_]+", re.sub(r"\d", "0", line.lower())))
        for _, line in lines
    ]
    if match:
        prints = simhash(pa.array(forms), match.blocks, match.block_bits)
        octaves = np.floor(
            np.log2([[len(form) or 1] for form in forms])
            + np.arange(match.blocks) / match.blocks
        )

    def meet(a: int, b: int) -> bool:
        is_near = (
            np.bitwise_count(prints[a] ^ prints[b]).sum() <= match.most_differing_bits
        )
        return is_near and ((prints[a] == prints[b]) & (octaves[a] == octaves[b])).any()

    def links(a: int, b: int) -> bool:
        short, long = sorted((forms[a], forms[b]), key=len)
        is_possible = (
            short and 10 * len(short) >= 9 * len(long) and (not match or meet(a, b))
        )
        return is_possible and 10 * edit_distance(short, long) <= len(long)

    first = smallest_reachable(
        range(len(lines)), (p for p in combinations(range(len(lines)), 2) if links(*p))
    )
    kept = [line for place, line in enumerate(lines) if first[place] == place]
    return [
        "\n".join(line for owner, line in kept if owner == n) for n in range(len(texts))
    ]


@pytest.mark.parametrize(
    "match",
    [
        LineMatchConfig(),
        LineMatchConfig(blocks=9, block_bits=14, most_differing_bits=30),
    ],
)
def test_kept_lines_equal_brute_force(spark, match):
    common = [generate_text(12 + 10 * seed, seed) for seed in range(4)]
    texts = [
        "\n".join(
            [
                generate_text(20, 50 + n),
                replace_words(common[n % 4], n % 3, n),
                "",
                common[n % 3],
            ]
        )
        for n in range(40)
    ]
    texts.append(" ".join(reversed(common[3].split())))
    found = (
        dedup_lines(table(spark, enumerate(texts)), match).orderBy("doc_id").collect()
    )
    assert [row.text for row in found] == brute_force(texts, match)
    assert found[-1].n_removed == 0


def test_links_that_no_pivot_finds_are_settled_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TILE_SIDE", 8)
    # Filled-in templates share blocks without linking; each has one near copy.
    filled = [
        f"{generate_text(50, 0)} {generate_text(12, seed)}" for seed in range(1, 21)
    ]
    texts = filled + [with_typos(line, 1, seed) for seed, line in enumerate(filled)]
    match = LineMatchConfig(blocks=3)
    found = (
        dedup_lines(table(spark, enumerate(texts)), match).orderBy("doc_id").collect()
    )
    assert [row.text for row in found] == brute_force(texts, match)


def test_most_long_lines_with_one_changed_word_are_found(spark):
    originals = [generate_text(60, seed) for seed in range(100)]
    texts = [
        "\n".join(originals),
        "\n".join(replace_words(line, 1, n) for n, line in enumerate(originals)),
    ]
    first, second = (
        dedup_lines(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert first.n_removed == 0 and second.n_removed >= 75


def test_recall_against_edit_similarity_alone(spark):
    pairs = [
        (line, replace_words(line, 1, seed))
        for seed in range(200)
        for line in [generate_text(20 + seed % 20, seed)]
    ]
    pairs = [
        (x, y) for x, y in pairs if 10 * edit_distance(x, y) <= max(len(x), len(y))
    ]
    texts = ["\n".join(lines) for lines in zip(*pairs)]
    first, second = (
        dedup_lines(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert first.n_removed == 0 and second.n_removed >= 0.95 * len(pairs)


def test_kept_lines_equal_those_by_edit_similarity_alone(spark):
    originals = [
        f"{generate_text(8 + 4 * seed, seed)}, no. {seed}" for seed in range(12)
    ]
    texts = [
        "\n".join(with_typos(line, n // 2, n) for line in originals[n:])
        for n in range(4)
    ]
    texts += [
        originals[3].upper(),
        with_typos(originals[5], 40, 0),
        f"---\n{generate_text(9, 99)}\n---",
    ]
    found = dedup_lines(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [row.text for row in found] == brute_force(texts)


@pytest.mark.parametrize("words, typos", [(7, 1), (100, 13)])
def test_nine_in_ten_lines_with_typos_share_a_block(words, typos):
    originals = [generate_text(words, seed) for seed in range(300)]
    copies = [with_typos(line, typos, seed) for seed, line in enumerate(originals)]
    x, y = (
        simhash(pa.array(lines), LineMatchConfig.blocks, LineMatchConfig.block_bits)
        for lines in (originals, copies)
    )
    assert (x == y).any(axis=1).mean() > 0.9 and not (x[1:] == y[:-1]).any()


def test_no_pair_is_lost_between_lengths(spark):
    texts = [
        "\n".join(generate_text(15 + seed + more, seed) for seed in range(60))
        for more in (0, 2)
    ]
    found = dedup_lines(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [row.text for row in found] == brute_force(texts, LineMatchConfig())


def test_odd_rows(spark):
    long_line = generate_text(30_000, 9)
    rows = [
        (1, "Posted 2026-01-02, by Ann.\n\n---\nown words\nposted 1999/12/31 BY ANN\r"),
        (2, "\n---\nOwn  words!"),
        (3, None),
        (4, ""),
        (5, "twice\ntwice"),
        (5, "twice\ntwice"),
        (None, "twice"),
        (6, long_line),
        (7, f"{long_line} end\nrest"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    found = dedup_lines(docs.selectExpr("*", "'x' AS n_lines", "'x' AS n_removed"))
    assert found.columns == [*docs.columns, "n_lines", "n_removed"]
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in found.collect()
    ) == {
        (1, "Posted 2026-01-02, by Ann.\n\n---\nown words", 5, 1): 1,
        (2, "\n---", 3, 1): 1,
        (3, None, 0, 0): 1,
        (4, "", 1, 0): 1,
        (5, "twice", 2, 1): 2,
        (None, "", 1, 1): 1,
        (6, long_line, 1, 0): 1,
        (7, "rest", 2, 1): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_tables_without_any_line(spark, rows):
    assert sorted(row[:2] for row in dedup_lines(table(spark, rows)).collect()) == rows


@settings(max_examples=500, deadline=None)
@patch.object(line_similarity, "FEWEST_ROWS_PER_WINDOW", 3)
@given(st.text("abé", max_size=20), st.text("abé", min_size=1, max_size=20))
def test_the_edit_limit_is_exact(x, y):
    for pair in ((x, y), (x + generate_text(6, 1) + y, y + generate_text(6, 1) + x)):
        distance = edit_distance(*pair)
        assert within_edits(*pair, distance) and not within_edits(*pair, distance - 1)


@settings(max_examples=200, deadline=None)
@patch.multiple(
    line_similarity, FEWEST_LANES=1, LONGEST_UNALIGNED=50, LONGEST_IN_LANE=65
)
@given(
    st.lists(
        st.tuples(st.text("abé", max_size=20), st.text("abé", min_size=1, max_size=20))
    )
)
def test_the_edit_limits_are_exact_side_by_side(pairs):
    pairs = pairs + [
        (x + generate_text(6, 1) + y, y + generate_text(6, 1) + x) for x, y in pairs
    ]
    limited = [
        (x, y, int(edit_distance(x, y)) - less) for x, y in pairs for less in (0, 1)
    ]
    assert within_edits_batch(limited).tolist() == [True, False] * len(pairs)


def test_many_pairs_are_not_compared_one_by_one():
    line = generate_text(60, 0)
    pairs = [
        (f"{line} {generate_text(3, seed)}", with_typos(line, seed, seed))
        for seed in range(60)
    ]
    limited = [
        (x, y, int(edit_distance(x, y)) - less) for x, y in pairs for less in (0, 1)
    ]
    with patch.object(line_similarity, "within_edits", wraps=within_edits) as alone:
        assert within_edits_batch(limited).tolist() == [True, False] * len(pairs)
    assert alone.call_count < line_similarity.FEWEST_LANES


def test_buckets_with_the_same_members_are_searched_once(spark):
    members = {7: [1, 2], -3: [2, 1], 9: [1, 2], 4: [1, 2, 3], 5: [0, 3], 6: [1, 3]}
    rows = [(bucket, node) for bucket, nodes in members.items() for node in nodes]
    with Workspace(spark, "test") as work:
        found = line_dedup._deduplicate_buckets(
            table(spark, rows, "bucket bigint, node bigint"), work
        ).collect()
    assert sorted(found) == sorted(row for row in rows if row[0] not in (7, 9))


def test_a_comparison_searches_a_line_once_for_each_letter():
    line = generate_text(100, 1)
    with patch.object(np, "packbits", wraps=np.packbits) as search:
        assert line_similarity._within_edits_banded(line, with_typos(line, 20, 0), 20)
    assert search.call_count == len(set(line))


def test_very_long_lines_of_the_same_words_in_another_order_are_told_apart():
    line = generate_text(50_000, 1)
    assert not within_edits(line, " ".join(reversed(line.split())), len(line) // 10)


def test_a_fingerprint_does_not_depend_on_the_lines_beside_it():
    lines = ["a", "ab", generate_text(3, 1), generate_text(2_000, 2), "字字 é"]
    assert (
        simhash(pa.array(lines), 12, 32)
        == np.vstack([simhash(pa.array([line]), 12, 32) for line in lines])
    ).all()
