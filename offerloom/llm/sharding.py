"""Partition a corpus into shards of bounded size with extendible hashing (Fagin et al., 1979).

A bucket holds the rows that share a hash prefix. Only buckets over the byte limit split on the next bit, so when the
corpus grows, only the rows of overflowing shards are reassigned. A bucket's id is its prefix after a leading 1 bit:
the root bucket is 1, and the children of bucket b are 2b and 2b + 1. Only built-in SQL functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr

from offerloom.functions.sql import with_columns, named, select_columns
from offerloom.llm.frames import Workspace
from offerloom.llm.replicas import RowHasher
from offerloom.operators.lookup import SkewAwareLookup

SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 62
BITS_PER_PASS = 6
TEXT_BYTES_EXPR = "bigint(coalesce(octet_length(text), 0))"
# The id of a row's deepest possible bucket; its ancestor bucket ids are bit prefixes of this one.
HASH_PATH_EXPR = f"shiftrightunsigned(row_hash, {64 - HASH_BITS}) | {2**HASH_BITS}L"
SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes", "oversized")
# Writer options that produce one file per shard.
SHARD_WRITE_OPTIONS = {"partitionBy": "shard_id", "compression": "zstd"}


def assign_shards(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Add ``shard_id``, ``shard_depth`` (the prefix length in bits), ``shard_bytes`` and ``oversized`` to ``docs``.

    Each shard's rows are contiguous and sorted by hash. Size is the UTF-8 length of ``text``, 0 for null, and the limit
    is inclusive. Duplicate rows and ids are distributed like any others. A text longer than the limit gets its own
    shard, marked ``oversized``. Empty buckets produce no shards, so an empty table has none.
    """
    if shard_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    hasher = RowHasher(docs, seed)
    with Workspace(docs.sparkSession, "shards") as workspace:
        sizes = workspace.save(
            select_columns(
                hasher.table(TEXT_BYTES_EXPR), path=HASH_PATH_EXPR, n_bytes="payload"
            )
        )
        row_count, total_bytes = sizes.selectExpr(
            "count(*)", "coalesce(sum(n_bytes), 0)"
        ).first()
        slot_bits = min(row_count, total_bytes // shard_bytes).bit_length() + 1
        directory = SkewAwareLookup(
            _build_shard_directory(
                _find_leaf_buckets(sizes, shard_bytes, slot_bits, workspace), slot_bits
            ),
            ["slot"],
        )

    assigned = with_columns(
        select_columns(hasher.table("struct(*)"), "payload", path=HASH_PATH_EXPR),
        slot=_bucket_expr("path", slot_bits),
    )
    shard_expr = f"filter(shards, shard -> shard.shard_id = {_bucket_expr('path', 'shard.shard_depth')})[0]"
    assigned = select_columns(
        directory.attach(assigned), "payload", "path", shard=shard_expr
    ).select("*", "shard.*")
    ordered = assigned.repartition("shard_id").sortWithinPartitions("shard_id", "path")
    doc_columns = (
        col("payload")[name].alias(name) for name in docs.drop(*SHARD_COLUMNS).columns
    )
    return ordered.select(*doc_columns, *SHARD_COLUMNS)


def write_shards(
    docs: DataFrame, output_dir: str, shard_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Write one Parquet file per shard, in ``shard_id=<id>`` under a new directory, and return the table as written."""
    sharded = assign_shards(docs, shard_bytes, seed)
    sharded.write.parquet(output_dir, **SHARD_WRITE_OPTIONS)
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _bucket_expr(path: str, depth: int | str) -> str:
    return f"shiftright({path}, {HASH_BITS} - {depth})"


def _find_leaf_buckets(
    sizes: DataFrame, max_bytes: int, initial_depth: int, workspace: Workspace
) -> DataFrame:
    """Return the leaf buckets: those that don't split and are either the root or a child of a split bucket.

    Each pass aggregates several depths at once, and the next reads only the rows of buckets that are still too large.
    """
    aggregates = named(n_bytes="sum(n_bytes)", low="min(low)", high="max(high)")
    rows = select_columns(sizes, "n_bytes", low="path", high="path")
    buckets = None
    min_depth = 0
    max_depth = initial_depth
    while True:
        deepest_buckets = rows.groupBy(expr(_bucket_expr("low", max_depth))).agg(
            *aggregates
        )
        ancestors = with_columns(
            deepest_buckets, depth=f"explode(sequence({min_depth}, {max_depth}))"
        )
        bucket_stats = (
            with_columns(ancestors, bucket=_bucket_expr("low", "depth"))
            .groupBy("bucket", "depth")
            .agg(*aggregates)
        )
        bucket_stats = workspace.save(
            with_columns(bucket_stats, splits=f"n_bytes > {max_bytes} AND low != high")
        )
        buckets = bucket_stats if buckets is None else buckets.union(bucket_stats)
        pending = bucket_stats.filter(f"splits AND depth = {max_depth}").select(
            "bucket"
        )
        if pending.isEmpty():
            break
        rows = workspace.save(
            rows.join(
                pending, expr(f"bucket = {_bucket_expr('low', max_depth)}"), "left_semi"
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)

    children = select_columns(
        buckets.filter("splits"), bucket="explode(array(2 * bucket, 2 * bucket + 1))"
    )
    reachable = buckets.join(children, "bucket", "left_semi").unionByName(
        buckets.filter("depth = 0")
    )
    columns = dict(
        zip(SHARD_COLUMNS, ("bucket", "depth", "n_bytes", f"n_bytes > {max_bytes}"))
    )
    return select_columns(reachable.filter("NOT splits"), **columns)


def _build_shard_directory(shards: DataFrame, slot_bits: int) -> DataFrame:
    """Map each ``slot``, a fixed-length hash prefix, to the ``shards`` that overlap it.

    A shallow shard spans many slots. Deeper shards share a slot, to avoid doubling the whole directory.
    """
    extra_bits = f"({slot_bits} - shard_depth)"
    slot_range = f"sequence(shiftleft(shard_id, {extra_bits}), shiftleft(shard_id + 1, {extra_bits}) - 1)"
    slots = f"if({extra_bits} >= 0, {slot_range}, array(shiftright(shard_id, -{extra_bits})))"
    entries = select_columns(
        shards, slot=f"explode({slots})", shard=f"struct({', '.join(SHARD_COLUMNS)})"
    )
    return entries.groupBy("slot").agg(collect_list("shard").alias("shards"))
