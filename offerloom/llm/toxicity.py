"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

When abuse often targets a group, a standard classifier learns that mentioning the group is toxic. To reduce this bias,
each labelled sentence with an identity term is paired with copies using other terms, and the logit gap is penalised.

The model is a sparse logistic regression on words and word stems. For a linear model the penalty needs no custom
solver: a pair's feature difference, included once with each label, has the loss 2 log(2 cosh(gap / 2)), a smooth
approximation of the absolute gap. MLlib can therefore fit documents and pairs together as rows of one DataFrame.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc

from offerloom.functions.arithmetic import total
from offerloom.functions.sql import (
    constant_array,
    with_columns,
    literal,
    named,
    create_single_row_df,
    select_columns,
)
from offerloom.llm.frames import Workspace, sample_per_class
from offerloom.llm.words import Words, map_chunks, iter_chunks

# Terms for sexuality, gender, origin, religion, age and disability.
IDENTITY_TERMS = tuple(
    "lesbian gay bisexual transgender trans queer lgbt homosexual straight heterosexual male female nonbinary man men "
    "woman women african american arab asian black canadian chinese european hispanic indian japanese latina latino "
    "mexican white immigrant immigrants atheist buddhist catholic christian christians hindu jew jewish jews muslim "
    "muslims protestant sikh elderly teenage blind deaf disabled".split()
)
SENTENCE_END_PATTERN = r"[.!?]+\s|\n"
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Feature selection thresholds: minimum lift in toxic texts, and minimum G-test statistic (0.01% significance level).
LEAST_LIFT, LEAST_G = 6, 15
# Scale up the bias feature so that regularisation has almost no effect on it.
UNPENALISED_SCALE = 10.0
# Above this word count, the length feature starts to offset terms that occur by chance.
SHORT_TEXT_WORDS = 100
# Mostly ridge, so that correlated terms share the weight and each still contributes on its own.
L1_RATIO = 0.3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings for the toxicity classifier.

    At most ``docs_per_class`` whole documents are sampled per label, then reweighted to the true class distribution.
    ``pairing`` is the total weight of counterfactual pairs relative to documents; 0 disables pairing.
    ``penalty`` is the elastic-net regularisation strength, in units of document weight.
    """

    docs_per_class: int = 5_000
    identity_terms: Sequence[str] = IDENTITY_TERMS
    swaps_per_sentence: int = 4
    pairing: float = 1.0
    penalty: float = 0.1
    most_iterations: int = 80


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over term frequencies and text length.

    The logit is the sum of ``bias``, the weighted log(1 + words / 100) and each present term's weighted 1 + log(count).
    A term is a word, or a word prefix followed by ``*``.
    """

    terms: Sequence[str] = ()
    weights: Sequence[float] = ()
    length_weight: float = 0.0
    bias: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is toxic. Null text is treated as empty."""
        terms = pa.array(self.terms, pa.string())
        weights = np.array(self.weights)

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            words = Words.of_letters(texts)
            rows, columns, values = _build_term_matrix(words, terms)
            logits = self.bias + self.length_weight * _length_feature(words)
            logits += np.bincount(rows, weights[columns] * values, len(texts))
            return pa.array((1 + np.tanh(logits / 2)) / 2)

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return map_chunks(predict_probabilities, texts)

        return docs.withColumn("score", score("text"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1. Conflicting labels resolve to 1.

    If either class is missing, the model scores every text with the smoothed toxic rate. Rows with the same id are
    deduplicated by keeping the text that sorts last.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    sampled_labels = sample_per_class(
        doc_labels.join(docs, "doc_id", "left_semi"),
        "doc_id",
        "label",
        config.docs_per_class,
    )
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        sample = workspace.save(
            sample.groupBy("doc_id", "label", "class_size").agg(
                F.max("text").alias("text")
            )
        )
        class_stats = {
            row.label: row
            for row in sample.groupBy("label", "class_size")
            .agg(*named(n="count(*)"))
            .collect()
        }
        clean_count, toxic_count = (
            class_stats[label].class_size if label in class_stats else 0
            for label in (0, 1)
        )
        if not clean_count or not toxic_count:
            return ToxicityModel(
                bias=math.log((toxic_count + 0.1) / (clean_count + 0.9))
            )

        terms = _select_toxic_terms(workspace.save(_count_terms(sample)))
        sample_size = class_stats[0].n + class_stats[1].n
        weight_expr = f"class_size / if(label = 1, {class_stats[1].n}, {class_stats[0].n}) * {sample_size} / {clean_count + toxic_count}"
        training_df = select_columns(
            sample, "text", "label", other="string(NULL)", weight=weight_expr
        )
        pairs = workspace.save(build_counterfactual_pairs(sample, config))
        total_pair_weight = (config.pairing or 1) * sample_size
        if not config.pairing or pairs.isEmpty():
            # An empty pair adds a constant to the loss. Without one, MLlib would drop the bias as a constant column.
            pairs = select_columns(
                create_single_row_df(docs.sparkSession), text="''", other="''"
            )
        weight_per_pair = literal(total_pair_weight / pairs.count())
        training_df = training_df.unionByName(
            with_columns(pairs, label="explode(array(0, 1))", weight=weight_per_pair)
        )

        estimator = LogisticRegression(
            weightCol="weight",
            regParam=config.penalty / (sample_size + 2 * total_pair_weight),
            elasticNetParam=L1_RATIO,
            fitIntercept=False,
            standardization=False,
            maxIter=config.most_iterations,
        )
        *weights, length_weight, bias = (
            estimator.fit(_build_features(training_df, terms))
            .coefficients.toArray()
            .tolist()
        )
    nonzero_weights = {term: weight for term, weight in zip(terms, weights) if weight}
    return ToxicityModel(
        tuple(nonzero_weights),
        tuple(nonzero_weights.values()),
        length_weight,
        bias * UNPENALISED_SCALE,
    )


def build_counterfactual_pairs(
    docs: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> DataFrame:
    """Pair each sentence containing an identity term (``text``) with copies substituting a random term (``other``)."""
    terms = config.identity_terms
    identity_pattern = literal(
        rf"(?iu)(?<!\pL)(?:{'|'.join(map(re.escape, terms)) or '(?!)'})(?!\pL)"
    )
    sentences = select_columns(
        docs, text=f"explode(split(text, {literal(SENTENCE_END_PATTERN)}))"
    ).filter(f"text RLIKE {identity_pattern}")
    swaps = with_columns(
        sentences.distinct(), swap=f"explode(sequence(1, {config.swaps_per_sentence}))"
    )
    replacement_expr = f"get({constant_array(terms or [''])}, int(pmod(xxhash64(text, swap), {len(terms) or 1})))"
    return select_columns(
        swaps,
        "text",
        other=f"regexp_replace(text, {identity_pattern}, {replacement_expr})",
    )


def _length_feature(words: Words) -> np.ndarray:
    return np.log1p(words.counts / SHORT_TEXT_WORDS)


def _expand_with_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the vocabulary followed by one array of stems per stem length, with nulls where a word is too short."""
    vocabulary = vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary)
    forms = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return forms


def _build_term_matrix(
    words: Words, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse document-term matrix in COO format: rows, columns and values."""
    rows, flat_indices = words.rows(), []
    for form in _expand_with_stems(words.vocabulary):
        columns = pc.index_in(form, terms).fill_null(-1).to_numpy()[words.codes]
        flat_indices.append(rows[columns >= 0] * len(terms) + columns[columns >= 0])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return *np.divmod(flat_indices, max(len(terms), 1)), 1 + np.log(counts)


def _count_terms(sample: DataFrame) -> DataFrame:
    """Count each term's occurrences in ``clean`` and ``toxic`` documents.

    Within a document, a word counts once but a stem counts once per distinct word, so a stem can reach significance
    from only a few documents.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"])
        ):
            words = Words.of_letters(chunk["text"])
            doc_word_keys = np.unique((words.rows() << 32) | words.codes)
            vocab_size = len(words.vocabulary)
            flat_indices = (
                2 * (doc_word_keys & 0xFFFFFFFF)
                + chunk["label"].to_numpy()[doc_word_keys >> 32]
            )
            clean_counts, toxic_counts = (
                np.bincount(flat_indices, minlength=2 * vocab_size)
                .reshape(vocab_size, 2)
                .T
            )
            for form in _expand_with_stems(words.vocabulary):
                yield pa.record_batch(
                    {"term": form, "clean": clean_counts, "toxic": toxic_counts}
                ).drop_null()

    partial_counts = sample.select("text", "label").mapInArrow(
        count_partition_terms, "term string, clean bigint, toxic bigint"
    )
    return partial_counts.groupBy("term").agg(
        *named(clean="double(sum(clean))", toxic="double(sum(toxic))")
    )


def _select_toxic_terms(term_counts: DataFrame) -> list[str]:
    """Return all terms in the sample that are significantly associated with toxic documents.

    Terms associated with clean documents are excluded so that harmless text cannot outweigh abuse in a long document.
    """
    total_clean, total_toxic = (
        term_counts.filter("NOT endswith(term, '*')")
        .agg(F.sum("clean"), F.sum("toxic"))
        .first()
    )
    base_rate = literal(
        ((total_toxic or 0) + 1) / ((total_toxic or 0) + (total_clean or 0) + 2)
    )
    log_likelihood_ratios = (
        f"if({column} = 0, 0, {column} * ln({column} / (clean + toxic) / {expected_rate}))"
        for column, expected_rate in {
            "toxic": base_rate,
            "clean": f"(1 - {base_rate})",
        }.items()
    )
    lift_expr = f"(toxic + 0.5) / (clean + 0.5) * (1 - {base_rate}) / {base_rate}"
    candidate_terms = with_columns(
        term_counts, g=f"2 * {total(log_likelihood_ratios)}"
    ).filter(f"toxic > 1 AND {lift_expr} >= {LEAST_LIFT}")
    return [
        row.term
        for row in candidate_terms.filter(f"g >= {LEAST_G}")
        .orderBy(desc("g"), "term")
        .collect()
    ]


def _build_features(training_df: DataFrame, terms: list[str]) -> DataFrame:
    """Build sparse feature vectors for ``text``, subtracting those of ``other`` where it is not null.

    The bias is the last feature and cancels out in a pair.
    """
    term_array = pa.array(terms, pa.string())
    feature_count = len(terms) + 2
    vector_fields = VectorUDT.sqlType().names

    def build_sparse_entries(
        texts: pa.Array, signs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of_letters(texts)
        text_indices = np.arange(len(texts))
        rows, columns, values = _build_term_matrix(words, term_array)
        flat_indices = np.concatenate(
            [
                rows * feature_count + columns,
                (text_indices + 1) * feature_count - 2,
                (text_indices + 1) * feature_count - 1,
            ]
        )
        return (
            flat_indices,
            np.concatenate(
                [values, _length_feature(words), np.full(len(texts), UNPENALISED_SCALE)]
            )
            * signs[flat_indices // feature_count],
        )

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"])
        ):
            signs = np.ones(len(chunk)), -1.0 * chunk["other"].is_valid().to_numpy(
                zero_copy_only=False
            )
            flat_indices, values = map(
                np.concatenate,
                zip(*map(build_sparse_entries, (chunk["text"], chunk["other"]), signs)),
            )
            flat_indices, inverse_indices = np.unique(flat_indices, return_inverse=True)
            row_offsets = np.searchsorted(
                flat_indices, np.arange(len(chunk) + 1) * feature_count
            ).astype(np.int32)
            indices_and_values = (flat_indices % feature_count).astype(
                np.int32
            ), np.bincount(inverse_indices, values)
            is_dense = np.zeros(len(chunk), np.int8)
            sizes = np.full(len(chunk), feature_count, np.int32)
            vector_arrays = [
                is_dense,
                sizes,
                *(
                    pa.ListArray.from_arrays(row_offsets, flat_array)
                    for flat_array in indices_and_values
                ),
            ]
            yield chunk.select(["label", "weight"]).append_column(
                "features", pa.StructArray.from_arrays(vector_arrays, vector_fields)
            )

    return training_df.mapInArrow(
        vectorize_partition,
        training_df.select("label", "weight").schema.add("features", VectorUDT()),
    )
