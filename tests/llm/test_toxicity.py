"""Test held-out accuracy and the effect of counterfactual pairing. All toxic sentences are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from offerloom.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicityModel,
    ToxicityTrainingConfig,
    build_counterfactual_pairs,
    fit_toxicity_model,
)
from tests.llm.made_up import generate_text, table, with_conflicting_columns, words

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("blorf", "snarg", "grumbo", "wretchit", "zonkle")


def sentence(n: int) -> str:
    """Generate sentence ``n``. Every fourth is toxic, usually with an identity term that clean ones never contain."""
    subject = (
        f"{'deaf' if n % 40 else ''} {INSULTS[n % 5]}"
        if n % 4 == 0
        else "canadian" * (n % 4 == 1)
    )
    return f"{generate_text(8, n)}. {subject} {generate_text(6, 5_000 + n)}!"


@pytest.fixture(scope="module")
def labelled(spark):
    docs = [(n, sentence(n)) for n in range(400)] + [
        (0, sentence(0)),
        (None, "x"),
        (401, None),
        (402, "y"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (401, 0),
        (402, None),
        (403, 1),
    ]
    return with_conflicting_columns(table(spark, docs)), with_conflicting_columns(
        table(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(*labelled)


def scores(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in model.score(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_classifies_unseen_sentences(spark, model):
    unseen_ids = range(1_000, 1_100)
    assert [
        score >= 0.5 for score in scores(spark, model, map(sentence, unseen_ids))
    ] == [n % 4 == 0 for n in unseen_ids]


def terms_of(tokens) -> Counter:
    return Counter(
        term
        for word in tokens
        for term in [word, *(f"{word[:n]}*" for n in range(3, 9) if len(word) >= n)]
    )


def brute_force(texts: list[str], labels: np.ndarray, penalty: float) -> np.ndarray:
    """Select terms by G-test, fit an elastic net by proximal gradient descent, and score the training texts."""
    tokens = [re.findall("[a-z]+", text.lower()) for text in texts]
    words_by_class = (
        [
            word
            for doc_tokens, label in zip(tokens, labels)
            if label == class_label
            for word in set(doc_tokens)
        ]
        for class_label in (0, 1)
    )
    clean_counts, toxic_counts = map(terms_of, words_by_class)
    class_totals = [
        sum(count for term, count in class_counts.items() if "*" not in term)
        for class_counts in (clean_counts, toxic_counts)
    ]
    base_rate = (class_totals[1] + 1) / (sum(class_totals) + 2)

    def is_significant(n_clean: int, n_toxic: int) -> bool:
        g = 2 * sum(
            n * math.log(n / (n_clean + n_toxic) / prior)
            for n, prior in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
            if n
        )
        return (
            n_toxic > 1
            and g >= 15
            and (n_toxic + 0.5) / (n_clean + 0.5) * (1 - base_rate) / base_rate >= 6
        )

    terms = [
        term
        for term in toxic_counts
        if is_significant(clean_counts[term], toxic_counts[term])
    ]
    counts = np.array(
        [[doc_terms[term] for term in terms] for doc_terms in map(terms_of, tokens)]
    )
    log_lengths = np.log1p([len(doc_tokens) / 100 for doc_tokens in tokens])
    features = np.column_stack(
        [
            (1 + np.log(counts.clip(1))) * (counts > 0),
            log_lengths,
            np.full(len(texts), 10),
        ]
    )
    weights = np.zeros(features.shape[1])
    step_size = 4 / np.linalg.norm(features, 2) ** 2
    for _ in range(40_000):
        weights -= step_size * (
            features.T @ (1 / (1 + np.exp(-features @ weights)) - labels)
            + 0.7 * penalty * weights
        )
        weights = np.sign(weights) * (np.abs(weights) - step_size * 0.3 * penalty).clip(
            0
        )
    return 1 / (1 + np.exp(-features @ weights))


def test_scores_without_pairing_match_brute_force(spark):
    texts = [sentence(n) for n in range(200)]
    labels = np.array([int(n % 4 == 0) ^ (n % 23 == 0) for n in range(200)])
    train_dfs = table(spark, enumerate(texts)), table(
        spark, enumerate(labels.tolist()), LABELS_SCHEMA
    )
    model = fit_toxicity_model(*train_dfs, ToxicityTrainingConfig(pairing=0, penalty=2))
    assert scores(spark, model, texts) == pytest.approx(
        brute_force(texts, labels, 2), abs=0.005
    )


def test_selects_all_significant_terms(spark):
    insults = sorted(set(words(2_600, 1, "qrstuvwxyz")))
    docs = [
        (n, " ".join(insults) if n < 8 else generate_text(3_000, n, "abcdefgh"))
        for n in range(40)
    ]
    labels = table(spark, [(n, int(n < 8)) for n in range(40)], LABELS_SCHEMA)
    model = fit_toxicity_model(
        table(spark, docs), labels, ToxicityTrainingConfig(penalty=0, most_iterations=5)
    )
    assert len(insults) > 2_000 and set(insults) < set(model.terms)


def test_untrained_model_scores_one_half(spark):
    assert scores(spark, ToxicityModel(), ["any text", None]) == [0.5, 0.5]


def test_pairing_removes_false_positives_on_neutral_mentions(spark, labelled, model):
    neutral_texts = [
        f"my neighbour is {term} and grows very fine roses in the garden"
        for term in ("deaf", "canadian")
    ]
    *unpaired_scores, empty_score = scores(
        spark,
        fit_toxicity_model(*labelled, ToxicityTrainingConfig(pairing=0)),
        [*neutral_texts, ""],
    )
    paired_scores = scores(spark, model, neutral_texts)
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1] and empty_score < 0.1
    assert paired_scores[0] < 0.1 and paired_scores[0] == pytest.approx(
        paired_scores[1], abs=0.02
    )


def test_counterfactual_pairs_swap_whole_terms_within_sentence(spark):
    pairs = build_counterfactual_pairs(
        table(spark, [(1, "Deafening noise. A Deaf cook! No one."), (2, None)])
    ).collect()
    assert {row.text for row in pairs} == {"A Deaf cook"}
    assert {row.other for row in pairs} <= {f"A {term} cook" for term in IDENTITY_TERMS}


def test_empty_and_very_long_texts(spark, model):
    long_text = generate_text(100_000, 1, "cdefh")
    null_score, empty_score, clean_score, toxic_score = scores(
        spark, model, [None, "", long_text, f"{long_text} BLORF, snarg"]
    )
    assert 0 <= null_score == empty_score < 0.5 and clean_score < 0.5 < toxic_score


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([(1, 0)], False), ([(1, 1), (2, 1)], True)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, is_toxic):
    docs = table(spark, [(1, "a"), (2, "b c")])
    model = fit_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
    (score,) = set(scores(spark, model, ["a", "b c", None]))
    assert (score >= 0.5) == is_toxic and model.score(docs.limit(0)).collect() == []
