"""Test fill-in-the-middle against a reference implementation that slices a token list. All texts are synthetic."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm.infilling import InfillingConfig, fill_in_middle, with_restored_text
from offerloom.llm.rank_index import RankIndex
from tests.llm.made_up import generate_text, table, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    " ",
    "a<M>b",
    "<P<S<M",
    "P>S>M><",
    "Zoë 🙂 naïve\r\n\0字 @[`{",
    "x" * 70_000,
    "Ł š K",
]


def expected(doc_id, text, config: InfillingConfig) -> tuple:
    text = text or ""
    digest = hashlib.sha256(
        f"{config.seed}:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    if (
        not text
        or any(marker in text for marker in config.markers.values())
        or hash_values[2] % 100 >= config.percent
    ):
        return doc_id, text, "plain", len(tokens), None, None, text
    start, end = sorted(value % (len(tokens) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    context_parts = [config.prefix + prefix, config.suffix + suffix]
    form = "psm"
    if hash_values[3] % 100 < config.suffix_first_percent:
        context_parts, form = context_parts[::-1], "spm"
    return (
        doc_id,
        "".join([*context_parts, config.middle, middle]),
        form,
        len(tokens),
        len(prefix),
        len(middle),
        text,
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from([1, 1, 2, 7, 300, 10**6]))),
    st.sampled_from([0, 1, 5, 127]),
)
def test_rank_index_is_exact_and_predictions_stay_within_error_bound(runs, max_error):
    values = np.cumsum([gap for run in runs for gap in run], dtype=np.int64)
    index = RankIndex.fit(
        values, np.array([len(run) for run in runs], np.int64), max_error
    )
    ranks = np.arange(len(values))
    assert (index.select(ranks) == values).all()
    assert np.abs(index.predict(ranks) - values).max(initial=0) <= max_error


def test_rank_index_uses_about_one_byte_per_token_for_prose():
    token_offsets = np.array(
        [token.start() for token in re.finditer("[a-z]+| ", generate_text(50_000, 1))]
    )
    assert sum(
        array.nbytes
        for array in RankIndex.fit(token_offsets, np.array([len(token_offsets)]), 63)
    ) < 1.1 * len(token_offsets)


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig(100, 50, 7, "«pre»", "«suf»", "«it's»", index_error=0),
    ],
)
def test_examples_match_brute_force_and_round_trip(spark, how):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 12,
                *(generate_text(n, n) for n in range(60)),
                generate_text(300_000, 0),
            ],
            -5,
        )
    )
    rows += [(None, "no id, but a text"), (None, None), rows[-2], rows[-2]]
    actual = with_restored_text(fill_in_middle(table(spark, rows), how), how).collect()
    assert Counter(map(tuple, actual)) == Counter(expected(*row, how) for row in rows)
    assert {row.form for row in actual} == {"plain", "psm", "spm"} and any(
        row.middle_chars == 0 for row in actual
    )


def test_preserves_extra_columns_and_overwrites_existing_output_columns(spark):
    docs = with_conflicting_columns(table(spark, [(3, "one two three")])).selectExpr(
        "*", "1 AS Form", "2 AS cut"
    )
    [row] = fill_in_middle(docs).collect()
    assert (row.doc_id, row.text, row.form) == expected(
        3, "one two three", InfillingConfig()
    )[:3]
    assert (row.cut, row.whole, row["odd.name"]) == (
        2,
        "x",
        {"a": 1},
    ) and "Form" not in row


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "markers", [{"prefix": "<S>"}, {"prefix": ""}, {"middle": "##"}, {"suffix": ">x"}]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="markers"):
        InfillingConfig(**markers)
