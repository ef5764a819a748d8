"""Test CRF inference against exhaustive enumeration, and model accuracy on synthetic languages."""

from itertools import product

import numpy as np
import pytest

from offerloom.llm import crf
from offerloom.llm.crf import forward_backward
from offerloom.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    fit_language_model,
    filter_by_language_score,
)
from tests.llm.made_up import generate_text, table, with_conflicting_columns

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "aeioklmnp", "bb": "aeiorstuv", "cc": "абвгдежзи"}


def generate_language_text(lang: str, count: int, seed: int) -> str:
    return generate_text(count, seed, ALPHABETS[lang])


@pytest.fixture(scope="module")
def corpus(spark):
    languages = enumerate(list(ALPHABETS) * 30)
    rows = [
        (
            n,
            f"{generate_language_text(lang, 30, n)} oao {generate_language_text(lang, 30, 500 + n)}",
            lang,
        )
        for n, lang in languages
    ]
    edge_cases = [
        rows[0],
        (None, "zz", "dd"),
        (900, "12", "ee"),
        (901, None, "ff"),
        (902, "zz", None),
    ]
    return table(spark, rows + edge_cases, LABELLED_DOCS_SCHEMA)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(with_conflicting_columns(corpus))


@pytest.mark.parametrize("piece_words", [crf.PIECE_WORDS, 2, 1])
def test_forward_backward_matches_brute_force(monkeypatch, piece_words):
    monkeypatch.setattr(crf, "PIECE_WORDS", piece_words)
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 3])
    emissions = 3 * rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for chain in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = [np.array(path, int) for path in product(range(3), repeat=len(chain))]
        weights = np.exp(
            [
                emissions[path, chain].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, chain] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, lengths, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


@pytest.mark.parametrize("evidence", [1, 0.01], ids=["short memory", "long memory"])
def test_long_sequence_marginals_match_unchunked_pass(evidence):
    emissions = evidence * np.random.default_rng(1).normal(size=(5_000, 3))
    transitions = 9 * np.eye(3)
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for n in range(1, len(emissions)):
        forward[n] += np.logaddexp.reduce(forward[n - 1] + transitions.T, axis=1)
        backward[-n - 1] = np.logaddexp.reduce(
            transitions + emissions[-n] + backward[-n], axis=1
        )
    expected = np.exp(forward + backward - np.logaddexp.reduce(forward[-1]))
    assert np.allclose(
        forward_backward(emissions.T, np.array([5_000]), transitions)[0],
        expected.T,
        atol=1e-9,
    )


def test_breaks_language_ties_alphabetically(spark):
    uniform_model = LanguageModel(
        ["aa", "bb"], [], np.zeros((2, crf.BUCKETS)), np.zeros((2, 2))
    )
    assert uniform_model.predict(table(spark, [(1, "some words")])).first()[2:4] == (
        "aa",
        0.5,
    )


def test_classifies_three_hundred_languages(spark):
    scripts = {
        f"{n:03d}": "".join(chr(0x4E00 + 3 * n + k) for k in range(3))
        for n in range(300)
    }
    train_rows, test_rows = (
        [(int(n), generate_text(30, seed, scripts[n]), n) for n in scripts]
        for seed in (1, 2)
    )
    large_model = fit_language_model(
        table(spark, train_rows, LABELLED_DOCS_SCHEMA),
        LanguageTrainingConfig(passes=1, steps=50),
    )
    assert (
        large_model.predict(table(spark, test_rows, LABELLED_DOCS_SCHEMA))
        .filter("lang_pred = lang")
        .count()
        >= 285
    )


def test_predicts_language_of_unseen_documents(spark, model):
    assert model.languages == list(ALPHABETS)
    rows = [
        (n, generate_language_text(lang, 5, 1_000 + n).upper(), lang)
        for n, lang in enumerate(list(ALPHABETS) * 30)
    ]
    assert all(
        row.lang_pred == row.lang
        for row in model.predict(table(spark, rows, LABELLED_DOCS_SCHEMA)).collect()
    )


def test_labels_code_switched_spans_and_resolves_shared_words_by_context(spark, model):
    text = f"{generate_language_text('aa', 5, 1)} oao {generate_language_text('aa', 4, 2)}, {generate_language_text('bb', 3, 3)} oao {generate_language_text('bb', 3, 4)}"
    prediction = model.predict(
        table(spark, [(1, f"{text} 42 {generate_language_text('cc', 3, 5)}")])
    ).first()
    assert prediction.spans == [(0, 10, "aa"), (10, 7, "bb"), (17, 3, "cc")]
    assert prediction.lang_pred == "aa" and prediction.score == pytest.approx(
        0.5, abs=0.03
    )


def test_predict_and_filter_handle_edge_cases(spark, model):
    long_text = f"{generate_language_text('aa', 20_000, 1)} {generate_language_text('bb', 60_000, 2)}"
    mixed_text = " ".join(generate_language_text(lang, 10, 3) for lang in ALPHABETS)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301 \U0001f600"),
        (4, long_text),
        (5, mixed_text),
        (None, "rust"),
        (None, "rust"),
    ]
    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "1 AS lang_pred", "0 AS n_words", "2 AS spans"
    )
    predictions = {
        row.doc_id: (row.lang_pred, round(row.score, 2))
        for row in model.predict(docs).collect()
    }
    assert [predictions[n] for n in (1, 2, 3, 4)] == [("und", 0)] * 3 + [("bb", 0.75)]
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.orderBy("doc_id").collect()
    ] == [None, None, 4]


def test_training_is_independent_of_row_order(corpus, model):
    assert np.array_equal(
        fit_language_model(corpus.repartition(5)).weights, model.weights
    )


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = table(
        spark, [(1, "some words", None), (2, "123", None)], LABELLED_DOCS_SCHEMA
    )
    untrained_model = fit_language_model(docs)
    assert {
        (row.lang_pred, row.score) for row in untrained_model.predict(docs).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in filter_by_language_score(docs, untrained_model).collect()
    ] == [1]
    assert untrained_model.predict(docs.limit(0)).collect() == []
