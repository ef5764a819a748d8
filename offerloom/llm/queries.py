"""Queries that run each corpus operator with its production settings on full Parquet tables in a directory."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.sql import with_columns, literal, named, select_columns
from offerloom.llm.decontamination import measure_contamination
from offerloom.llm.embedding_dedup import embedding_components
from offerloom.llm.infilling import fill_in_middle, with_restored_text
from offerloom.llm.inner_product_search import top_inner_products
from offerloom.llm.jaccard_join import jaccard_components
from offerloom.llm.language import fit_language_model
from offerloom.llm.line_dedup import dedup_lines
from offerloom.llm.main_text import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from offerloom.llm.mixing import mix_sources
from offerloom.llm.sharding import SHARD_COLUMNS, TEXT_BYTES_EXPR, write_shards
from offerloom.llm.toxicity import fit_toxicity_model
from offerloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from offerloom.llm.vector_codes import fit_codebooks
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.runtime import materialize, new_scratch_dir

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
IS_TOXICITY_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"
IS_LANGUAGE_HOLDOUT = "crc32(string(doc_id)) % 4 = 2"
IS_SEARCH_QUERY = "vec_id % 20 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_reference_sql(query: str) -> str:
    """Load a query's brute-force DuckDB reference SQL. Only queries with a matching file in this package have one."""
    return files(__package__).joinpath(f"{query}.sql").read_text(encoding="utf-8")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights trained on the pages whose markup declares an article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_token_weights(label_by_markup(pages)))
    return select_columns(
        extracted, "page_id", "url", "text", n_chars="bigint(length(text))"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels is held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = fit_toxicity_model(
        docs, labels.filter(f"NOT ({IS_TOXICITY_HOLDOUT})")
    ).score(docs)
    return select_columns(
        scored,
        "doc_id",
        held_out=IS_TOXICITY_HOLDOUT,
        score="score",
        predicted="int(score >= 0.5)",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by a matching rule, falling back to its host's trust and distrust scores."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 13-grams, and summarise the matching items."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return select_columns(
        contamination,
        "doc_id",
        "n_words",
        n_hit="bigint(size(hit_words))",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards, by default to the shared scratch directory, and return their shard assignments."""
    written = write_shards(
        read_table(spark, data_dir, "documents"),
        output_dir or new_scratch_dir(spark, "shards"),
    )
    return select_columns(written, "doc_id", *SHARD_COLUMNS, n_bytes=TEXT_BYTES_EXPR)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    return with_columns(
        dedup_lines(read_table(spark, data_dir, "documents")),
        n_chars="bigint(length(text))",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate cluster within its label, at a cosine threshold of 0.98."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of the documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(
        docs.filter(f"NOT ({IS_LANGUAGE_HOLDOUT})")
    ).predict(docs)
    flagged = with_columns(predictions, held_out=IS_LANGUAGE_HOLDOUT)
    return select_columns(
        flagged,
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "n_words",
        n_spans="bigint(size(spans))",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with digests of the output and the restored text."""
    examples = with_restored_text(
        fill_in_middle(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    return select_columns(
        examples.withColumnRenamed("n_tokens", "n"),
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        output_sha256="sha2(text, 256)",
        restored_sha256="sha2(restored, 256)",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's four-byte code, quantization error and its label's total error; null labels form one group."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(embeddings)
    encoded = codebooks.encode(embeddings)
    encoded = materialize(
        select_columns(
            encoded,
            "vec_id",
            code="lower(hex(code))",
            error="error",
            label="struct(label)",
        )
    )
    label_totals = SkewAwareLookup(
        encoded.groupBy("label").agg(
            *named(label_error="try_sum(error)", n="count(*)")
        ),
        ["label"],
        "n",
    )
    digest = literal(codebooks.digest)
    return select_columns(
        label_totals.attach(encoded),
        "vec_id",
        "code",
        "error",
        "label_error",
        codebooks_sha256=digest,
    )


def embedding_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 other vectors by inner product for every twentieth vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(embeddings.filter(IS_SEARCH_QUERY), embeddings)
