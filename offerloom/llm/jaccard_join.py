"""Exact Jaccard self-join on word shingles, with prefix filters under several global orderings (Rong et al., 2013).

A set of n shingles shares at least ceil(t n) of them with any set whose similarity to it is at least t. So under any
global shingle ordering, the prefixes of two such sets (their first n - ceil(t n) + 1 shingles) must overlap. Each
ordering gives a filter with no false negatives, and only pairs that pass every filter are verified:

1. Prefilter with extended prefixes in hash order, which rules out any match for most documents.
2. Bucket the remaining documents by their prefixes in ascending frequency order to generate candidate pairs.
   Boilerplate sorts last, so it stays out of the prefixes.
3. Keep the candidate pairs whose prefixes also overlap under two more hash orderings.
4. Verify the remaining pairs by intersecting their full shingle sets.

Shingles are compared by 64-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from offerloom.functions.sql import with_columns, named, select_columns
from offerloom.llm.buckets import link_within_buckets
from offerloom.llm.frames import Workspace, salted_join, filter_by_keys
from offerloom.llm.words import (
    iter_chunks,
    hash_words,
    offsets,
    places,
    rehash,
    mix64,
    split_on_whitespace,
)
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.runtime import materialize

EXTRA_PREFIX_COLUMNS = ("second_prefix", "third_prefix")
# The prefilter extends the prefix by one shingle per this many shingles of required overlap.
PREFILTER_PREFIX_EXTENSION = 4


@dataclass(frozen=True)
class JaccardConfig:
    """Documents match if their ``shingle_words``-word shingle sets have Jaccard similarity of at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the similarity must be from 1 to 100 percent"
            )

    def least_shared(self, size: int) -> int:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return (size * self.percent + 99) // 100

    def least_shared_sql(self, size: str) -> str:
        return f"div({size} * {self.percent} + 99, 100)"

    def prefix(self, size: int) -> int:
        return size - self.least_shared(size) + 1


def jaccard_components(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields one shingle;
    a null or blank text yields none and never matches. Each row is compared using its own text, so ids may be
    duplicated or null. A component whose ids are all null has a null ``component_id``.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component. Rows with no words never match and are kept.

    If several rows in a component share that id, the tie is broken by row content.
    """
    labelled = _assign_components(docs, config).filter("first_row IS NOT NULL")
    row_key = "struct(doc_id, xxhash64(text) AS text_hash)"
    duplicate_keys = materialize(
        labelled.filter("row_key != first_row OR rows_alike > 1")
        .select("row_key")
        .distinct()
    )
    deduplicated = filter_by_keys(docs, row_key, duplicate_keys, "left_anti")

    tied_keys = (
        labelled.filter("row_key = first_row AND rows_alike > 1")
        .select("row_key")
        .distinct()
    )
    if tied_keys.isEmpty():
        return deduplicated
    tied_rows = select_columns(
        filter_by_keys(docs, row_key, materialize(tied_keys), "left_semi"),
        row_key=row_key,
        whole="struct(*)",
    )
    return deduplicated.union(
        tied_rows.groupBy("row_key")
        .agg(*named(whole="min_by(whole, string(whole))"))
        .select("whole.*")
    )


def _assign_components(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return component assignments, plus ``row_key``, ``first_row`` and ``rows_alike`` for deduplication."""
    docs = docs.select("doc_id", "text")
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        prefiltered = workspace.save(_prefilter_docs(docs, config))
        candidate_docs = filter_by_keys(
            docs,
            "doc_id",
            prefiltered.filter("n_shingles IS NULL").select("doc_id"),
            "left_semi",
        )
        signatures = workspace.save(
            with_columns(
                _compute_signatures(candidate_docs, config),
                node="monotonically_increasing_id()",
            )
        )

        canonical_nodes = (
            signatures.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(F.min("node").alias("node"))
        )
        canonical_nodes = workspace.save(canonical_nodes)
        distinct_sets = filter_by_keys(
            signatures, "node", canonical_nodes.select("node"), "left_semi"
        )
        components = link_within_buckets(
            workspace.save(_build_prefix_index(distinct_sets, config, workspace)),
            _meets_jaccard_threshold(
                "x.size", "y.size", "least(x.rest, y.rest)", config
            ),
            lambda pairs: _verify_pairs(pairs, signatures, config, workspace),
            workspace,
        )
        set_components = select_columns(
            canonical_nodes.join(components, "node", "left"),
            "set_digest",
            component="coalesce(component, node)",
        )
        singletons = with_columns(
            prefiltered.filter("n_shingles IS NOT NULL"), component_id="doc_id"
        )
        return materialize(
            _label_rows(signatures, set_components).unionByName(
                singletons, allowMissingColumns=True
            )
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, word_counts = split_on_whitespace(pc.ascii_lower(texts))
    # Zero-pad between texts so that a text shorter than the shingle size still yields one shingle of its own.
    word_indices = np.arange(len(words)) + np.repeat(
        np.arange(len(texts)) * shingle_words, word_counts
    )
    padded = np.zeros(len(words) + (len(texts) + 1) * shingle_words, np.uint64)
    padded[word_indices] = hash_words(words)
    window_hashes = padded[:-shingle_words]
    for step in range(1, shingle_words):
        window_hashes = mix64(window_hashes) + padded[step : step - shingle_words]

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingles = mix64(
        window_hashes[
            word_indices[places(word_counts) < np.repeat(shingle_counts, word_counts)]
        ]
    )
    sorted_shingles = (
        np.sort(shingles[start:stop])
        for start, stop in pairwise(offsets(shingle_counts))
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_shingles
    ]


def _to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.Array:
    list_offsets = offsets(np.array([len(array) for array in arrays])).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, np.concatenate(arrays).astype(dtype))


def _map_shingle_sets(
    docs: DataFrame,
    config: JaccardConfig,
    compute_columns: Callable[[list], dict],
    schema: str,
) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and the columns that ``compute_columns`` derives from the shingle sets."""
    passthrough_schema = docs.drop("text").schema

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            shingle_sets = compute_shingle_sets(chunk["text"], config.shingle_words)
            passthrough_columns = {
                name: chunk[name] for name in passthrough_schema.names
            }
            yield pa.record_batch(
                {
                    **passthrough_columns,
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    **compute_columns(shingle_sets),
                }
            )

    return docs.mapInArrow(
        shingle_batches,
        f"{passthrough_schema.toNullable().toDDL()}, n_shingles bigint, {schema}",
    )


def _prefilter_docs(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return one row per id, with ``n_shingles`` set if the document cannot have a match and null otherwise.

    If two matching sets each extend their prefix by at least k shingles, the prefixes share at least k + 1 (Wang, Li
    and Feng, 2012). Counting the shingles unique to each prefix is therefore sufficient and avoids a join.
    """

    def get_extended_prefix(shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        return shingles[
            : config.prefix(size)
            + max(config.least_shared(size) - 1, 0) // PREFILTER_PREFIX_EXTENSION
        ]

    def compute_columns(shingle_sets: list[np.ndarray]) -> dict:
        return {
            "prefix": _to_list_array(
                [get_extended_prefix(shingles) for shingles in shingle_sets], np.int64
            )
        }

    prefixes = _map_shingle_sets(docs, config, compute_columns, "prefix array<bigint>")
    docs_by_shingle = select_columns(
        prefixes, "doc_id", "n_shingles", shingle="explode(prefix)"
    ).groupBy("shingle")
    unshared_shingles = docs_by_shingle.agg(
        *named(n="count(*)", doc_id="min(doc_id)", n_shingles="min(n_shingles)")
    ).filter("n = 1")

    min_overlap = config.least_shared_sql("n_shingles")
    prefix_length = f"n_shingles - {min_overlap} + 1 + div({min_overlap} - 1, {PREFILTER_PREFIX_EXTENSION})"
    min_prefix_overlap = f"1 + div({config.least_shared_sql(min_overlap)} - 1, {PREFILTER_PREFIX_EXTENSION})"
    singletons = (
        unshared_shingles.groupBy("doc_id", "n_shingles")
        .count()
        .filter(f"{prefix_length} - count < {min_prefix_overlap}")
    )

    tagged_ids = select_columns(singletons, "doc_id", "n_shingles", n="0").union(
        select_columns(docs, "doc_id", n_shingles="NULL", n="1")
    )
    return tagged_ids.groupBy("doc_id").agg(
        *named(n_shingles="if(sum(n) = 1, max(n_shingles), NULL)")
    )


def _compute_signatures(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    """Compute each row's shingle set, its digest, and its prefixes under the extra orderings as 32-bit hashes."""

    def compute_columns(shingle_sets: list[np.ndarray]) -> dict:
        prefixes = {
            name: _to_list_array(
                [
                    np.sort(rehash(shingles, seed))[: config.prefix(len(shingles))]
                    for shingles in shingle_sets
                ],
                np.int32,
            )
            for seed, name in enumerate(EXTRA_PREFIX_COLUMNS)
        }
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        return {
            "set_digest": digests,
            "shingles": _to_list_array(shingle_sets, np.int64),
            **prefixes,
        }

    schema = "set_digest binary, shingles array<bigint>" + "".join(
        f", {name} array<int>" for name in EXTRA_PREFIX_COLUMNS
    )
    return _map_shingle_sets(
        with_columns(docs, text_hash="xxhash64(text)"), config, compute_columns, schema
    )


def _build_prefix_index(
    shingle_sets: DataFrame, config: JaccardConfig, workspace: Workspace
) -> DataFrame:
    """Build an inverted index with one row per shared shingle in each set's prefix, ordered by ascending frequency.

    ``rest`` is the number of shingles from that position to the end of the set, inclusive.
    """
    shingles = select_columns(
        shingle_sets, "node", size="n_shingles", bucket="explode(shingles)"
    )
    shared_shingles = workspace.save(
        shingles.groupBy("bucket")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    frequency_desc_window = "PARTITION BY node ORDER BY frequency DESC, bucket DESC"
    with_frequency = salted_join(shingles, shared_shingles, "bucket", uses="frequency")
    ranked = with_columns(
        with_frequency, rest=f"row_number() OVER ({frequency_desc_window})"
    )
    prefix_shingles = ranked.filter(f"rest >= {config.least_shared_sql('size')}")
    # If one set falls short of its share of the required overlap, the other needs a surplus to offset it.
    # Two documents generated from the same template both fall short.
    overlap_deficit = f"{2 * config.percent}L * size - {100 + config.percent}L * rest"
    return select_columns(
        prefix_shingles,
        "bucket",
        "node",
        rank=overlap_deficit,
        sketch="struct(size, rest)",
    )


def _meets_jaccard_threshold(
    size: str, other_size: str, overlap: str, config: JaccardConfig
) -> str:
    """Build a SQL predicate for the Jaccard threshold. Integer arithmetic keeps it exact at the boundary."""
    return f"{100 + config.percent}L * {overlap} >= {config.percent}L * ({size} + {other_size})"


def _verify_pairs(
    pairs: DataFrame, signatures: DataFrame, config: JaccardConfig, workspace: Workspace
) -> DataFrame:
    def join_signatures(pairs: DataFrame, *columns: str) -> DataFrame:
        pair_signatures = filter_by_keys(
            signatures,
            "node",
            select_columns(pairs, node="explode(array(a, b))"),
            "left_semi",
        )
        lookup = select_columns(
            pair_signatures, "node", side=f"struct({', '.join(columns)})"
        )
        return salted_join(pairs, lookup.toDF("b", "y"), "b").join(
            lookup.toDF("a", "x"), "a"
        )

    prefixes_overlap = " AND ".join(
        f"arrays_overlap(x.{name}, y.{name})" for name in EXTRA_PREFIX_COLUMNS
    )
    candidates = workspace.save(
        join_signatures(pairs, *EXTRA_PREFIX_COLUMNS)
        .filter(prefixes_overlap)
        .select("a", "b")
    )
    is_match = _meets_jaccard_threshold(
        "x.n_shingles",
        "y.n_shingles",
        "size(array_intersect(x.shingles, y.shingles))",
        config,
    )
    return (
        join_signatures(candidates, "n_shingles", "shingles")
        .filter(is_match)
        .select("a", "b")
    )


def _label_rows(rows: DataFrame, set_components: DataFrame) -> DataFrame:
    """Label each row with its component's first row. Duplicates are aggregated to one row per set before any join."""
    rows = select_columns(
        rows, "n_shingles", "set_digest", row_key="struct(doc_id, text_hash)"
    )
    row_counts = rows.groupBy("row_key", "n_shingles", "set_digest").agg(
        count("*").alias("rows_alike")
    )
    min_key_expr = "min(struct(row_key.doc_id IS NULL, row_key))"
    set_stats = rows.groupBy("set_digest").agg(
        *named(n="count(*)", earliest=min_key_expr)
    )
    set_stats = materialize(set_stats.join(set_components, "set_digest"))
    first_rows = set_stats.groupBy("component").agg(
        *named(first_row="min(earliest).row_key", sets="count(*)")
    )
    labels = (
        SkewAwareLookup(first_rows, ["component"], "sets")
        .attach(set_stats)
        .select("set_digest", "first_row", "n")
    )
    labels = SkewAwareLookup(labels, ["set_digest"], "n")
    return select_columns(
        with_columns(
            labels.attach(row_counts), each_row="explode(sequence(1L, rows_alike))"
        ),
        "n_shingles",
        "row_key",
        "first_row",
        "rows_alike",
        doc_id="row_key.doc_id",
        component_id="if(first_row IS NULL, row_key.doc_id, first_row.doc_id)",
    )
