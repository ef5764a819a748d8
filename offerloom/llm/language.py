"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

Training needs only one language label per document. Spans of labelled documents are shuffled into synthetic
code-switched text with a known language for every word, so transitions are learned along with the word features.
Shards of spans are trained in parallel, and their weights are averaged after each epoch (iterative parameter mixing;
McDonald, Hall and Mann, 2010).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from offerloom.functions.sql import with_columns, literal, select_columns
from offerloom.llm.crf import BUCKETS, Features, forward_backward
from offerloom.llm.frames import Workspace, sample_per_class
from offerloom.llm.words import CHUNK_BYTES, Words, map_chunks, offsets, places

UNDETERMINED_LANGUAGE = "und"
# The weights are sent to every executor; this limit allows up to 2,048 languages.
MAX_MODEL_BYTES = 2**30
SPANS_PER_SHARD, SPANS_PER_STEP = 2_000, 64
LEARNING_RATE = 0.3
PREDICTION_SCHEMA = (
    "lang_pred string, score double, n_words bigint, "
    "spans array<struct<first_word bigint, n_words bigint, lang string>>"
)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Settings for fitting the model on at most ``docs_per_language`` full documents per language.

    Documents are split into spans of 1 to ``longest_span`` words. Each language's lexicon holds its ``lexicon_words``
    most frequent words. Training runs for ``passes`` epochs, in which up to ``shards`` tasks each take ``steps``
    AdaGrad steps.
    """

    docs_per_language: int = 500
    longest_span: int = 24
    lexicon_words: int = 1_000
    shards: int = 8
    passes: int = 3
    steps: int = 40


@dataclass(frozen=True)
class LanguageModel:
    """CRF model with a lexicon, a row of feature ``weights`` and a row of ``transitions`` for each language."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``n_words`` and single-language word ``spans`` to ``docs``.

        A word is a sequence of letters. The prediction is the language with the highest expected fraction of words,
        with ties broken by name, and the score is that fraction. Text that is null or has no letters gets ``und`` with
        score 0, as does all text if the model has no languages.
        """

        @arrow_udf(PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            # Memory use per chunk grows with the number of languages, so scale the chunk size down.
            return map_chunks(
                self._predict, texts, CHUNK_BYTES // (1 + len(self.languages) // 8)
            )

        prediction = predict("text")
        return docs.withColumns(
            {
                name: prediction[name]
                for name in ("lang_pred", "score", "n_words", "spans")
            }
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        words = Words.of_letters(texts)
        row_indices = words.rows()
        language_names = pa.array(self.languages or [UNDETERMINED_LANGUAGE])
        marginals = np.zeros((1, len(row_indices)))
        if self.languages:
            scores = Features.of(words.vocabulary, self.lexicons).scores(self.weights)
            marginals, _ = forward_backward(
                scores[:, words.codes], words.counts, self.transitions
            )

        word_fractions = np.array(
            [np.bincount(row_indices, row, len(texts)) for row in marginals]
        ) / np.maximum(words.counts, 1)
        word_fractions = word_fractions.round(9)
        labels = marginals.argmax(axis=0)
        positions = places(words.counts)
        span_starts = np.flatnonzero((positions == 0) | (labels != np.roll(labels, 1)))
        spans = pa.StructArray.from_arrays(
            [
                positions[span_starts],
                np.diff(span_starts, append=len(labels)),
                language_names.take(labels[span_starts]),
            ],
            ["first_word", "n_words", "lang"],
        )
        list_offsets = offsets(
            np.bincount(row_indices[span_starts], minlength=len(texts))
        ).astype(np.int32)
        columns = {
            "lang_pred": pc.if_else(
                words.counts > 0,
                language_names.take(word_fractions.argmax(axis=0)),
                UNDETERMINED_LANGUAGE,
            ),
            "score": word_fractions.max(axis=0),
            "n_words": words.counts,
            "spans": pa.ListArray.from_arrays(list_offsets, spans),
        }
        return pa.StructArray.from_arrays(columns.values(), columns)

    def _improved(
        self, spans: pa.Table, steps: int, rng: np.random.Generator
    ) -> "LanguageModel":
        """Return a copy of the model after ``steps`` AdaGrad updates, each on one sequence of sampled spans."""
        weights = self.weights.copy()
        transitions = self.transitions.copy()
        weight_accumulator = np.full_like(weights, 0.01)
        transition_accumulator = np.full_like(transitions, 1)
        for _ in range(steps):
            batch = spans.take(rng.integers(len(spans), size=SPANS_PER_STEP))
            words = Words.of_letters(batch["text"].combine_chunks())
            labels = np.repeat(
                pc.index_in(batch["lang"], pa.array(self.languages)).to_numpy(),
                words.counts,
            )
            one_hot = np.eye(len(self.languages))[:, labels]

            features = Features.of(words.vocabulary, self.lexicons)
            scores = features.scores(weights)[:, words.codes]
            marginals, expected_transitions = forward_backward(
                scores, np.array([len(labels)]), transitions
            )
            word_residuals = np.array(
                [
                    np.bincount(words.codes, row, len(words.vocabulary))
                    for row in one_hot - marginals
                ]
            )
            _adagrad_step(
                weights, weight_accumulator, *features.gradient(word_residuals)
            )
            _adagrad_step(
                transitions,
                transition_accumulator,
                slice(None),
                one_hot[:, :-1] @ one_hot[:, 1:].T - expected_transitions,
            )
        return replace(self, weights=weights, transitions=transitions)


def _adagrad_step(
    params: np.ndarray,
    accumulator: np.ndarray,
    columns: np.ndarray | slice,
    gradient: np.ndarray,
) -> None:
    accumulator[:, columns] += gradient**2
    params[:, columns] += LEARNING_RATE * gradient / np.sqrt(accumulator[:, columns])


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with no id, no language or no letters.

    Rows are deduplicated by id and language, keeping the text that sorts last.
    """
    with Workspace(docs.sparkSession, "language") as workspace:
        sampled_keys = workspace.save(
            sample_per_class(docs, "doc_id", "lang", config.docs_per_language)
        )
        sample = docs.select("doc_id", "lang", "text").join(
            broadcast(sampled_keys), ["doc_id", "lang"], "left_semi"
        )
        sample = sample.groupBy("doc_id", "lang").agg(F.max("text").alias("text"))
        word_pattern = literal(r"\pL[\pL\pM]*")
        sample = workspace.save(
            select_columns(
                sample,
                "doc_id",
                "lang",
                words=f"regexp_extract_all(lower(text), {word_pattern}, 0)",
            )
        )

        spans = _spans(sample, config.longest_span)
        span_counts = dict(spans.groupBy("lang").count().collect())
        languages = sorted(span_counts)
        if 4 * BUCKETS * len(languages) > MAX_MODEL_BYTES:
            raise ValueError(
                f"a model of {len(languages)} languages is too large to send to every executor"
            )
        lexicon = _build_lexicon(sample, config.lexicon_words).toArrow()
        model = LanguageModel(
            languages,
            [
                lexicon["word"].filter(pc.equal(lexicon["lang"], name)).combine_chunks()
                for name in languages
            ],
            np.zeros((len(languages), BUCKETS), np.float32),
            np.zeros((len(languages), len(languages))),
        )
        num_shards = min(
            config.shards, 1 + sum(span_counts.values()) // SPANS_PER_SHARD
        )
        sharded_spans = with_columns(
            spans, shard=f"int(pmod(xxhash64(text), {num_shards}))"
        ).repartitionById(num_shards, "shard")
        for epoch in range(config.passes if languages else 0):
            model = _run_parameter_mixing_epoch(
                model, sharded_spans, config.steps, epoch
            )
    return model


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows in which one language accounts for at least a ``min_score`` fraction of the words.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    predictions = model.predict(select_columns(docs, "text", whole="struct(*)"))
    return predictions.filter(
        f"n_words > 0 AND score >= {literal(min_score * bool(model.languages))}"
    ).select("whole.*")


def _spans(sample: DataFrame, max_span_length: int) -> DataFrame:
    with_span_length = with_columns(
        sample.filter("size(words) > 0"),
        length=f"int(1 + pmod(xxhash64(words), {max_span_length}))",
    )
    spans_expr = "transform(sequence(1, size(words), length), start -> array_join(slice(words, start, length), ' '))"
    return select_columns(with_span_length, "lang", text=f"explode({spans_expr})")


def _build_lexicon(sample: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` words per language by document frequency.

    Words found in only one document are excluded so that training, like inference, sees out-of-vocabulary words.
    """
    doc_frequencies = (
        select_columns(sample, "lang", word="explode(array_distinct(words))")
        .groupBy("lang", "word")
        .count()
    )
    ranked = with_columns(
        doc_frequencies.filter("count > 1"),
        place="row_number() OVER (PARTITION BY lang ORDER BY count DESC, word)",
    )
    return ranked.filter(f"place <= {size}").select("lang", "word")


def _run_parameter_mixing_epoch(
    model: LanguageModel, sharded_spans: DataFrame, steps: int, epoch: int
) -> LanguageModel:
    def train_shard(spans: pa.Table) -> pa.Table:
        shard = spans["shard"][0].as_py()
        spans = spans.sort_by([("lang", "ascending"), ("text", "ascending")])
        shard_model = model._improved(
            spans, steps, np.random.default_rng([epoch, shard])
        )
        params = np.hstack(
            [shard_model.weights, shard_model.transitions], dtype=np.float32
        )
        return pa.table(
            {
                "label": range(len(params)),
                "shard": [shard] * len(params),
                "row": list(map(bytes, params)),
            }
        )

    def deserialize_params(rows: pa.Table, sort_column: str) -> np.ndarray:
        return np.array(
            [
                np.frombuffer(row, np.float32)
                for row in rows.sort_by(sort_column)["row"].to_pylist()
            ]
        )

    def average_params(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "label": rows["label"][:1],
                "row": [deserialize_params(rows, "shard").mean(axis=0).tobytes()],
            }
        )

    shard_params = sharded_spans.groupBy("shard").applyInArrow(
        train_shard, "label bigint, shard bigint, row binary"
    )
    mean_params = deserialize_params(
        shard_params.groupBy("label")
        .applyInArrow(average_params, "label bigint, row binary")
        .toArrow(),
        "label",
    )
    return replace(
        model,
        weights=mean_params[:, :BUCKETS].copy(),
        transitions=mean_params[:, BUCKETS:].astype(float),
    )
