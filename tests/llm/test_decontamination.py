"""Test benchmark contamination detection against brute-force n-gram matching."""

import re
from collections import Counter

import pytest

from offerloom.llm import frames
from offerloom.llm.decontamination import measure_contamination, drop_contaminated
from offerloom.operators import lookup
from tests.llm.made_up import (
    generate_text,
    has_python_udf,
    table,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(doc_id, text, items) -> tuple:
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        ngram_size = min(len(item_tokens), 13)
        ngrams = {
            tuple(item_tokens[start : start + ngram_size])
            for start in range(len(item_tokens) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(doc_tokens))
            if tuple(doc_tokens[start : start + ngram_size]) in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.update([] if item_id is None else [str(item_id)])
    return (
        doc_id,
        len(doc_tokens),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_item_ids)),
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_tokens),
    )


@pytest.mark.parametrize("budget", [frames.BROADCAST_BYTES, 300])
def test_overlap_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, budget
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", budget)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", budget)
    long_item_words = words(40, 1)
    ngram_text = generate_text(13, 2)
    items = [
        (10, " ".join(long_item_words)),
        (9, " ".join(long_item_words[20:])),
        (2, ngram_text),
        (2, ngram_text),
        (3, "Solo"),
        (4, "two Words"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "no name here"),
        (7, "la " * 15),
        (8, "Él dijo"),
        (11, generate_text(200, 3)),
    ]
    texts = [
        None,
        "",
        "solo",
        "two",
        "TWO-words, two_words",
        "él dijo",
        "Él DIJO",
        "la " * 12,
        "la " * 30,
    ]
    texts += ["no name here", generate_text(200, 3)]
    texts += [
        " ".join(long_item_words[:12]),
        ", ".join(long_item_words[5:35]).upper(),
        " ".join(long_item_words[:13] + ["x"] + long_item_words[14:]),
    ]
    # An overlap of 13 in 260 words meets the 5% threshold exactly; 13 in 261 falls just below it.
    texts += [
        f"{generate_text(247, 4)} {ngram_text}",
        f"{ngram_text} {generate_text(248, 4)}",
        f"{generate_text(60_000, 5)} {ngram_text}",
    ]
    rows = [*enumerate(texts), (2, "solo"), (2, "not this"), (None, "solo again")]
    docs = with_conflicting_columns(table(spark, rows))
    benchmark = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))

    expected = [brute_force(*row, items) for row in rows]
    actual = measure_contamination(docs, benchmark)
    assert Counter(
        (*row[:2], tuple(row[2]), tuple(row[3]), row[4]) for row in actual.collect()
    ) == Counter(expected)
    assert not has_python_udf(actual)

    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert Counter(row[:2] for row in clean_docs.collect()) == Counter(
        row for row, expected_row in zip(rows, expected) if not expected_row[4]
    )


def test_handles_empty_inputs(spark):
    assert (
        measure_contamination(
            table(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert measure_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    ).collect() == [(1, 2, [], [], False)]
