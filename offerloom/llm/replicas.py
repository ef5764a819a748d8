"""Replicate rows and assign distinct hashes to duplicates, avoiding task skew from heavily repeated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from offerloom.functions.sql import with_columns, select_columns
from offerloom.llm.frames import filter_by_keys
from offerloom.runtime import materialize

COPIES_PER_BATCH = 256


def replicate_rows(df: DataFrame, max_copies: float) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 0 in ``copy_no``. ``row_hash`` must be unique per input row.

    If ``max_copies`` exceeds the batch size, batches of copies are repartitioned first to avoid skew.
    """
    batch_size = 1 if max_copies <= COPIES_PER_BATCH else COPIES_PER_BATCH
    batches = with_columns(
        df,
        batch=f"explode(if(copies > 0, sequence(0L, copies - 1, {batch_size}), NULL))",
    )
    if batch_size == 1:
        return batches.withColumnRenamed("batch", "copy_no")
    repartitioned = batches.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "row_hash",
        "batch",
    )
    return with_columns(
        repartitioned,
        copy_no=f"explode(sequence(batch, least(batch + {COPIES_PER_BATCH}, copies) - 1))",
    ).drop("batch")


class RowHasher:
    """Assigns a distinct, deterministic 64-bit hash to every row of a document table, including identical rows.

    A row whose ``doc_id`` is unique is hashed by that id alone, and is not shuffled. The others are hashed by their
    full content and their index among identical rows.
    """

    def __init__(self, docs: DataFrame, seed: int):
        self._docs, self._seed = docs, seed
        self._repeated = materialize(
            docs.groupBy("doc_id").agg(count("*").alias("n")).filter("n > 1")
        )
        self._most_repeats = self._repeated.agg(F.max("n")).first()[0]

    def table(self, payload: str) -> DataFrame:
        """Return ``row_hash`` and the ``payload`` expression for each row. The hashes don't depend on the payload."""
        unique_id_exprs = {
            "row_hash": f"xxhash64({self._seed}, doc_id)",
            "payload": payload,
        }
        if not self._most_repeats:
            return select_columns(self._docs, **unique_id_exprs)

        duplicate_ids = self._repeated.select("doc_id")
        duplicates = filter_by_keys(self._docs, "doc_id", duplicate_ids, "left_semi")
        hashed = select_columns(
            duplicates,
            row_hash=f"xxhash64({self._seed}, string(struct(*)))",
            payload=payload,
        )
        copy_counts = hashed.groupBy("row_hash", "payload").agg(
            count("*").alias("copies")
        )
        rehashed = select_columns(
            replicate_rows(copy_counts, self._most_repeats),
            "payload",
            row_hash="xxhash64(row_hash, copy_no)",
        )
        return select_columns(
            filter_by_keys(self._docs, "doc_id", duplicate_ids, "left_anti"),
            **unique_id_exprs,
        ).unionByName(rehashed)
