"""Test sharding against a reference implementation that splits hash buckets recursively."""

from collections import Counter

from offerloom.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from tests.llm.made_up import has_python_udf, table, with_conflicting_columns


def split(rows: list, max_bytes: int, bucket: int = 1, depth: int = 0) -> dict:
    if len(rows) < 2 or sum(row.size for row in rows) <= max_bytes:
        return {row.doc_id: (bucket, depth) for row in rows}
    halves = (
        [row for row in rows if row.hash >> (63 - depth) & 1 == bit] for bit in (0, 1)
    )
    return {
        k: v
        for bit, half in enumerate(halves)
        for k, v in split(half, max_bytes, 2 * bucket + bit, depth + 1).items()
    }


def test_shards_match_recursive_splitting(spark):
    text_expr = "repeat('é', int(if(id % 50 = 0, 490 + id / 25, id % 40))) AS text"
    docs = spark.range(600).selectExpr("id AS doc_id", text_expr)
    hashed_rows = docs.selectExpr(
        "doc_id", "xxhash64(0, doc_id) AS hash", "octet_length(text) AS size"
    ).collect()
    sharded_df = assign_shards(docs, 1_000)
    assert not has_python_udf(sharded_df)
    actual = sharded_df.collect()
    assert {row.doc_id: (row.shard_id, row.shard_depth) for row in actual} == split(
        hashed_rows, 1_000
    )
    assert {row.doc_id for row in actual if row.oversized} == {
        row.doc_id for row in hashed_rows if row.size > 1_000
    }


def test_adding_data_moves_rows_only_to_descendant_shards(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'0123456789' AS text")
    before, after = (
        {row.doc_id: bin(row.shard_id) for row in assign_shards(df, 300).collect()}
        for df in (docs.filter("doc_id < 200"), docs)
    )
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())


def test_write_shards_preserves_rows_and_respects_size_limit_with_duplicates(
    spark, tmp_path
):
    rows = [(1, "same text")] * 400 + [
        (1, "other"),
        (None, "no id"),
        (None, None),
        (2, ""),
        (3, "x" * 500),
    ]
    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "'old' AS shard_id"
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), 500)
    assert set(written_df.columns) == {*docs.columns, *SHARD_COLUMNS}
    actual = written_df.collect()
    shard_sizes = Counter()
    for row in actual:
        shard_sizes[row.shard_id] += len(row.text or "")
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(
        row.shard_bytes == shard_sizes[row.shard_id] <= 500 and not row.oversized
        for row in actual
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(shard_sizes)


def test_shard_file_is_sorted_by_hash(spark, tmp_path):
    written_df = write_shards(
        spark.range(99).selectExpr("id AS doc_id", "'x' AS text"),
        str(tmp_path / "shards"),
    )
    hashes = [
        row[0] % 2**64 for row in written_df.selectExpr("xxhash64(0, doc_id)").collect()
    ]
    assert hashes == sorted(hashes)


def test_small_and_empty_tables(spark):
    at_limit_df = assign_shards(table(spark, [(1, "ab"), (2, "cd")]), 4)
    assert at_limit_df.select(*SHARD_COLUMNS).collect() == [(1, 0, 4, False)] * 2
    assert assign_shards(table(spark, [])).collect() == []
