"""Build training shards from raw documents: language filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the session, the previous stage's output and the input directory. All but the last preserve the
document schema. Every stage returns an empty DataFrame for empty input, processes text of any length without
truncation, and passes extra columns through regardless of name; only the shard columns overwrite existing ones.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.llm.decontamination import drop_contaminated
from offerloom.llm.jaccard_join import drop_near_duplicates
from offerloom.llm.language import fit_language_model, filter_by_language_score
from offerloom.llm.mixing import mix_sources
from offerloom.llm.queries import read_table
from offerloom.llm.sharding import SHARD_WRITE_OPTIONS, assign_shards
from offerloom.llm.stages import load_or_compute_stage
from offerloom.runtime import new_scratch_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or in which no language accounts for at least half of the words.

    Duplicate rows get the same result, and null text is treated as containing no letters.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates; identical rows are kept once."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up 5% or more. Null and empty texts are kept.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Upsampled copies keep their id."""
    return mix_sources(docs, with_order=False)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each row to a shard. Copies of a document are distributed like any other rows.

    Null text counts as zero bytes, and a text over the byte limit gets its own shard.
    """
    return assign_shards(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each as Parquet under ``output_dir``; the last writes one file per shard.

    A rerun with the same output directory reuses the completed stages.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        write_options = SHARD_WRITE_OPTIONS if stage is shard else {}
        docs = load_or_compute_stage(
            spark,
            f"{output_dir.rstrip('/')}/{name}",
            partial(stage, spark, docs, data_dir),
            **write_options,
        )
    return docs
