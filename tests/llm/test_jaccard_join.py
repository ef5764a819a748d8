"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations

import pytest

from offerloom.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    jaccard_components,
)
from tests.llm.made_up import (
    replace_words,
    generate_text,
    smallest_reachable,
    table,
    with_conflicting_columns,
    words,
)


def brute_force(texts: list, config: JaccardConfig) -> set[tuple]:
    def get_shingles(text):
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - config.shingle_words + 1, bool(tokens)))
        return {tuple(tokens[start : start + config.shingle_words]) for start in starts}

    sets = list(map(get_shingles, texts))
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 0 < 100 * len(sets[a] & sets[b]) >= config.percent * len(sets[a] | sets[b])
    ]
    return {
        (n, len(sets[n]), component)
        for n, component in smallest_reachable(range(len(sets)), edges).items()
    }


@pytest.mark.parametrize(
    "rule", [JaccardConfig(), JaccardConfig(shingle_words=2, percent=50)]
)
def test_components_match_brute_force(spark, rule):
    base = generate_text(150, 1)
    passage = generate_text(70, 2)
    sliding_words = words(400, 3)
    texts = [
        None,
        "",
        " \n\t",
        "",
        "one",
        "ONE",
        "one two",
        "one\x0btwo",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["ha " * 900, "ha " * 5]
    texts += [replace_words(base, n % 5, n) for n in range(60)]
    texts += [f"{generate_text(n, 100 + n)} {passage}" for n in range(40)]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 100, 10)
    ]
    # Sharing 80 of 100 shingles meets the default threshold; 79 of 100 does not.
    texts += [
        generate_text(104, 4),
        generate_text(84, 4),
        generate_text(104, 5),
        generate_text(83, 5),
    ]
    texts += [
        generate_text(20_000, 6),
        generate_text(17_000, 6),
        generate_text(10_000, 6) + " " + generate_text(10_000, 7),
    ]
    texts += [generate_text(n, 200 + n) for n in range(1, 40)]
    components_df = jaccard_components(table(spark, enumerate(texts)), rule)
    assert set(map(tuple, components_df.collect())) == brute_force(texts, rule)


def test_rows_with_duplicate_or_null_ids_are_matched_by_text(spark):
    a, b, c, d = (generate_text(30, seed) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (5, b),
        (3, b),
        (None, b),
        (None, c),
        (8, d),
        (9, None),
        (9, None),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    expected = [
        (5, 26, 5),
        (5, 26, 5),
        (5, 26, 3),
        (3, 26, 3),
        (None, 26, 3),
        (None, 26, None),
        (8, 26, 8),
    ]
    assert Counter(map(tuple, jaccard_components(docs).collect())) == Counter(
        expected + [(9, 0, 9)] * 2
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, a), (3, b), (None, c), (8, d), (9, None), (9, None)]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table(spark):
    assert jaccard_components(table(spark, [])).collect() == []


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        JaccardConfig(percent=0)
