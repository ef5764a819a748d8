"""Exact and near-duplicate line removal across a corpus using SimHash (Charikar, 2002; Manku et al., 2007).

Each line is normalised by lower-casing it, stripping punctuation and replacing every digit with 0. Lines with the same
normalised form are one item. Candidate pairs come from joining items on their fingerprint blocks: by the pigeonhole
principle, edits that change fewer than all blocks leave a shared join key. Candidates are linked if the Hamming
distance between their fingerprints is small and their edit similarity is high enough. Only the first occurrence of
each connected component is kept.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from offerloom.functions.sql import (
    array_expr,
    with_columns,
    named,
    select_columns,
    struct_of,
)
from offerloom.llm.buckets import TILE_KEY, link_within_buckets, tile_unresolved_buckets
from offerloom.llm.frames import (
    Workspace,
    broadcast_if_small,
    fits_broadcast,
    salted_join,
    filter_by_keys,
    adaptive_left_join,
)
from offerloom.llm.line_similarity import within_edits_batch, normalise, simhash
from offerloom.llm.shared_keys import find_shared_keys
from offerloom.llm.words import as_bytes, map_chunks, iter_chunks, places
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.runtime import materialize

DOC_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
LINES_EXPR = r"split(text, '\n')"
PAIRS_PER_TASK = 5_000
TILE_SIDE = 128
PAIRS_PER_BATCH = 500
# Arrow recompiles the Unicode patterns on every call, which takes longer than applying them to a megabyte of text.
NORMALISE_BATCH_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two normalised lines as near duplicates.

    The fingerprint has ``blocks`` blocks of ``block_bits`` bits. More blocks find more heavily edited copies, but each
    adds one join key per line. Pairs with a Hamming distance above ``most_differing_bits`` are treated as chance
    collisions and not verified. ``edit_percent`` is the minimum Levenshtein similarity, relative to the longer line.
    """

    blocks: int = 12
    block_bits: int = 32
    most_differing_bits: int = 128
    edit_percent: int = 90

    def __post_init__(self):
        if (
            self.blocks < 1
            or not 0 < self.block_bits < 64
            or not 0 < self.edit_percent <= 100
        ):
            raise ValueError(
                "there must be a block or more, of 1 to 63 bits, and a similarity of 1 to 100 percent"
            )

    @property
    def parts(self) -> list[str]:
        """Column names of the fingerprint blocks."""
        return [f"block{i}" for i in range(self.blocks)]


def dedup_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (the original count) and ``n_removed``.

    Text is split on line feeds. Each duplicate group keeps its first occurrence, ordered by ``doc_id`` (nulls last)
    and then line number. Texts sharing an id are ordered by hash, and rows with the same id and text get the same
    result. Lines without a letter or digit are always kept, kept lines are unchanged, and a null text stays null with
    zero lines. Lines are compared in full regardless of length.
    """
    with Workspace(docs.sparkSession, "lines") as workspace:
        duplicates = _find_duplicate_lines(
            select_columns(docs, "text", doc=DOC_KEY), match, workspace
        )
        removals = materialize(
            duplicates.groupBy("doc").agg(*named(removed="collect_set(line_no)"))
        )

    annotated = select_columns(docs, whole="struct(*)", text="text", doc=DOC_KEY)
    annotated = annotated.join(
        broadcast_if_small(removals, "48 + 4 * size(removed)"), "doc", "left"
    )
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    result_cols = named(
        text=rf"if(removed IS NULL, text, array_join({kept_lines_expr}, '\n'))",
        n_lines="bigint(if(text IS NULL, 0, size(lines)))",
        n_removed="bigint(if(removed IS NULL, 0, size(removed)))",
    )
    text_col, *count_cols = result_cols
    column_names = docs.drop("n_lines", "n_removed").columns
    columns = [
        text_col if name == "text" else col("whole")[name].alias(name)
        for name in column_names
    ]
    return with_columns(annotated, lines=LINES_EXPR).select(*columns, *count_cols)


def _find_duplicate_lines(
    texts: DataFrame, match: LineMatchConfig, workspace: Workspace
) -> DataFrame:
    """Return ``doc`` and ``line_no`` for every occurrence except the first in each duplicate group."""
    lines = workspace.save(
        with_columns(
            _fingerprint_lines(texts, match), node="monotonically_increasing_id()"
        )
    )
    digest_counts = lines.groupBy("digest").agg(*named(item="min(node)", n="count(*)"))
    duplicate_lookup = SkewAwareLookup(digest_counts.filter("n > 1"), ["digest"], "n")
    occurrences = with_columns(
        duplicate_lookup.attach(lines), item="coalesce(item, node)", n="coalesce(n, 1)"
    ).drop("digest")
    if not duplicate_lookup.is_small:
        occurrences = workspace.save(occurrences)

    items = occurrences.filter("node = item")
    components = _find_line_components(
        texts, items, lines.count(), match, workspace
    ).toDF("item", "component")
    positions = select_columns(occurrences, "item", "n", place="struct(doc, line_no)")
    can_broadcast = fits_broadcast(components, "16")
    positions = adaptive_left_join(positions, components, "item", can_broadcast).filter(
        "n > 1 OR component IS NOT NULL"
    )
    group_members = workspace.save(
        select_columns(positions, "place", component="coalesce(component, item)")
    )
    first_occurrences = group_members.groupBy("component").agg(
        F.min("place").alias("place")
    )
    return group_members.join(first_occurrences, "place", "left_anti").select("place.*")


def _find_line_components(
    texts: DataFrame,
    items: DataFrame,
    line_count: int,
    match: LineMatchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return ``node`` and ``component`` for the linked ``items``, which hold one line per normalised form."""
    eligible_items = items.filter(f"{_max_edits_expr('(length + 1)', match)} > 0")
    postings = workspace.save(
        find_shared_keys(
            select_columns(eligible_items, "node", keys=_blocking_keys_expr(match)),
            line_count * match.blocks,
        )
    )
    postings = workspace.save(_deduplicate_buckets(postings, workspace))
    candidates = workspace.save(
        filter_by_keys(
            items,
            "node",
            workspace.save(postings.select("node").distinct()),
            "left_semi",
        )
    )
    sketches = select_columns(
        candidates,
        "node",
        sketch=f"struct(length, {', '.join(match.parts)})",
        rank="-n",
    )
    members = workspace.save(
        postings.join(sketches, "node").select("bucket", "node", "sketch", "rank")
    )

    normalised_lines = workspace.save(_fetch_normalised_lines(texts, candidates))
    verify, link_unresolved = (
        partial(step, wording=normalised_lines, match=match)
        for step in (_verify_pairs, _link_unresolved_items)
    )
    return link_within_buckets(
        members, _candidate_filter_expr(match), verify, workspace, link_unresolved
    )


def _deduplicate_buckets(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep only the lowest-keyed bucket for each set of members, since near duplicates share most of their blocks."""
    signature_cols = named(
        n="count(*)",
        low="bit_xor(xxhash64(0, node))",
        high="bit_xor(xxhash64(1, node))",
    )
    by_signature = (
        postings.groupBy("bucket").agg(*signature_cols).groupBy("n", "low", "high")
    )
    distinct_buckets = workspace.save(
        by_signature.agg(*named(bucket="min(bucket)")).select("bucket", "n")
    )
    return salted_join(postings, distinct_buckets, "bucket", uses="n").drop("n")


def _fingerprint_lines(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the position, digest, length and SimHash of each normalised line that contains a letter or digit."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunks(batch["text"], NORMALISE_BATCH_BYTES)
        ):
            doc_lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
            lines = normalise(doc_lines.flatten())
            has_words = pc.not_equal(lines, "")
            lines = lines.filter(has_words)
            columns = {
                "doc": chunk["doc"].take(
                    doc_lines.value_parent_indices().filter(has_words)
                ),
                "line_no": pa.array(
                    places(doc_lines.value_lengths().to_numpy()), pa.int32()
                ).filter(has_words),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, as_bytes(lines)), pa.binary()
                ),
                "length": pc.utf8_length(lines).cast(pa.int64()),
            }
            fingerprints = np.vstack(
                [
                    simhash(lines[rows], match.blocks, match.block_bits)
                    for rows in iter_chunks(lines)
                ]
            )
            yield pa.record_batch(columns | dict(zip(match.parts, fingerprints.T)))

    block_schema = ", ".join(f"{name} bigint" for name in match.parts)
    doc_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        fingerprint_batches,
        f"doc {doc_type}, line_no int, digest binary, length bigint, {block_schema}",
    )


def _blocking_keys_expr(match: LineMatchConfig) -> str:
    """Build a SQL array of blocking keys, one per fingerprint block, for joining items of similar length.

    Lengths are bucketed on a log2 scale, with the bucket boundaries offset differently for each block.
    """
    keys = (
        f"xxhash64({i}, {block}, floor(log2(length) + {i / match.blocks}D))"
        for i, block in enumerate(match.parts)
    )
    return array_expr(keys)


def _fetch_normalised_lines(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Re-read the ``wanted`` occurrences from their documents and return ``node`` and the normalised ``line``."""
    positions_by_doc = materialize(
        wanted.groupBy("doc").agg(*named(wanted="collect_list(struct(node, line_no))"))
    )
    matched_docs = with_columns(
        texts.join(
            broadcast_if_small(positions_by_doc, "48 + 32 * size(wanted)"), "doc"
        ),
        lines=LINES_EXPR,
    )
    raw_lines = matched_docs.selectExpr(
        "inline(transform(wanted, one -> struct(one.node AS node, lines[one.line_no] AS line)))"
    )

    @arrow_udf("string")
    def normalise_udf(lines: pa.Array) -> pa.Array:
        return map_chunks(normalise, lines, NORMALISE_BATCH_BYTES)

    return raw_lines.distinct().withColumn("line", normalise_udf("line"))


def _max_edits_expr(max_length_expr: str, match: LineMatchConfig) -> str:
    return f"div({max_length_expr} * {100 - match.edit_percent}L, 100)"


def _candidate_filter_expr(match: LineMatchConfig) -> str:
    hamming_distance = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in match.parts
    )
    max_edits = _max_edits_expr("greatest(x.length, y.length)", match)
    return f"abs(x.length - y.length) <= {max_edits} AND {hamming_distance} <= {match.most_differing_bits}"


def _verify_pairs(
    pairs: DataFrame, wording: DataFrame, match: LineMatchConfig
) -> DataFrame:
    def filter_by_edit_distance(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["x"])
        ):
            is_match = within_edits_batch(
                list(zip(*(chunk[name].to_pylist() for name in ("x", "y", "edits"))))
            )
            yield chunk.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    left, right = (
        filter_by_keys(wording, "node", pairs.select(node_col), "left_semi")
        for node_col in "ab"
    )
    # Pairs are small but CPU-intensive, so scale the partition count with the number of pairs.
    num_partitions = min(
        int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        1 + pairs.count() // PAIRS_PER_TASK,
    )
    line_pairs = salted_join(
        pairs.repartition(num_partitions, "a", "b"), right.toDF("b", "y"), "b"
    ).join(left.toDF("a", "x"), "a")
    pairs_with_limits = with_columns(
        line_pairs, edits=_max_edits_expr("greatest(length(x), length(y))", match)
    )
    return pairs_with_limits.mapInArrow(filter_by_edit_distance, "a bigint, b bigint")


def _link_unresolved_items(
    placed: DataFrame, wording: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Find links between items not already connected through a pivot.

    Lines are shuffled to their tiles, so candidate pairs are never materialised as rows.
    """
    member_fields = {
        "node": "node",
        "component": "nullif(component, largest)",
        "line": "line",
    }
    member_fields |= {
        "keys": _blocking_keys_expr(match),
        "blocks": array_expr(match.parts),
    }
    members = with_columns(
        placed.selectExpr("*", "sketch.*").join(wording, "node"),
        sketch=struct_of(member_fields),
    )
    unresolved_members, all_members = tile_unresolved_buckets(members, TILE_SIDE)
    # Tiles are small but CPU-intensive, so set the partition count explicitly instead of leaving it to AQE.
    num_partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = unresolved_members.unionByName(
        all_members, allowMissingColumns=True
    ).repartition(num_partitions, *TILE_KEY)
    tiles = partitioned.groupBy(TILE_KEY).agg(
        *named(outsiders="collect_list(x)", everyone="collect_list(y)")
    )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = list(
                _find_links_in_tiles(
                    (tile.as_py() for tile in batch.to_struct_array()), match
                )
            )
            yield pa.RecordBatch.from_pylist(
                links, pa.schema({"a": pa.int64(), "b": pa.int64()})
            )

    return tiles.select("bucket", "outsiders", "everyone").mapInArrow(
        find_links, "a bigint, b bigint"
    )


def _find_links_in_tiles(
    tiles: Iterable[dict], match: LineMatchConfig
) -> Iterator[dict]:
    """Yield one link per matching pair of components in each bucket.

    A pair of items that shares several buckets is tested only in the one with the lowest key.
    """

    def unpack_member(member: dict, bucket: int) -> tuple:
        lower_keys = {key for key in member["keys"] if key < bucket}
        fingerprint = sum(
            block << i * match.block_bits for i, block in enumerate(member["blocks"])
        )
        return (
            member["node"],
            member["component"],
            member["line"],
            lower_keys,
            fingerprint,
        )

    def iter_candidate_pairs(
        bucket: int, outsiders: list[dict], everyone: list[dict]
    ) -> Iterator[tuple]:
        sides = (
            [unpack_member(member, bucket) for member in side]
            for side in (outsiders, everyone)
        )
        for (a, x_component, x, x_keys, x_bits), (
            b,
            y_component,
            y,
            y_keys,
            y_bits,
        ) in product(*sides):
            should_compare = x_keys.isdisjoint(y_keys) and (
                y_component is None or x_component < y_component
            )
            if (
                not should_compare
                or (x_bits ^ y_bits).bit_count() > match.most_differing_bits
            ):
                continue
            max_edits = max(len(x), len(y)) * (100 - match.edit_percent) // 100
            if (
                abs(len(x) - len(y)) <= max_edits
                and (bucket, x_component, y_component) not in linked_components
            ):
                yield (x, y, max_edits), (bucket, x_component, y_component), {
                    "a": a,
                    "b": b,
                }

    linked_components = set()
    pairs = (pair for tile in tiles for pair in iter_candidate_pairs(**tile))
    while batch := list(islice(pairs, PAIRS_PER_BATCH)):
        for _, components, link in compress(
            batch, within_edits_batch([lines for lines, _, _ in batch])
        ):
            if components not in linked_components:
                linked_components.add(components)
                yield link
