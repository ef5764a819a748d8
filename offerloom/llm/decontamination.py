"""Benchmark contamination detection using a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

A window is a run of consecutive words from a benchmark item, represented as the set of its shingles and their offsets.
Text that contains the window contains all of them, so a one-shingle prefix is enough, and the rarest shingle in the
corpus is the most selective. Each prefix match yields one candidate span. Candidates that are longer than the document
or extend past either end are dropped, and the rest are verified by exact comparison with the windows.

Only built-in SQL is used. The corpus is scanned but never shuffled, as long as the prefixes can be broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set

from offerloom.functions.sql import (
    with_columns,
    literal,
    named,
    select_columns,
    inline_rows,
)
from offerloom.llm.frames import (
    Workspace,
    broadcast_if_small,
    fits_broadcast,
    salted_join,
    filter_by_keys,
    lower_ascii,
)
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.runtime import materialize

# All ASCII characters except digits and lowercase letters; A-Z are lowercased before splitting.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORDS_EXPR = f"array_remove(split({lower_ascii('text')}, {literal(SEPARATORS)}), '')"
DOC_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"


@dataclass(frozen=True)
class OverlapConfig:
    """A document is contaminated if windows of ``window_words`` words cover at least ``percent`` of its words.

    ``shingle_words`` only tunes the prefix filter and does not affect the result.
    """

    window_words: int = 13
    percent: int = 5
    shingle_words: int = 3


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per distinct document that contains a window of a benchmark item.

    The columns are ``doc`` (id and text hash), ``n_words``, ``hit_words`` (sorted zero-based positions of the matched
    words), ``item_ids`` (sorted strings) and ``contaminated``. An item shorter than a window counts as one window, and
    an item with null text or no words has none. Items with a null id still match but are omitted from ``item_ids``.
    """
    tokenized = select_columns(docs, doc=DOC_KEY, words=WORDS_EXPR)
    with Workspace(docs.sparkSession, "overlaps") as workspace:
        windows = workspace.save(_build_benchmark_windows(benchmark, config))
        sizes = [
            row[0]
            for row in windows.selectExpr(f"least(length, {config.shingle_words})")
            .distinct()
            .collect()
        ]
        shingles = _explode_shingles(tokenized, sizes or [config.shingle_words])
        windows = workspace.save(
            _with_rarest_shingle(windows, shingles, config, workspace)
        )

        spans = _find_candidate_spans(tokenized, shingles, windows, workspace)
        spans = SkewAwareLookup(
            windows.select("window", "item_ids", "frequency"), ["window"], "frequency"
        ).attach(spans)
        matches_by_doc = spans.filter("item_ids IS NOT NULL").groupBy("doc", "n_words")
        overlaps = matches_by_doc.agg(
            *named(
                hit_words="sort_array(array_distinct(flatten(collect_set(sequence(start, start + length - 1)))))",
                item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
            )
        )
        return materialize(
            with_columns(
                overlaps,
                contaminated=f"100L * size(hit_words) >= {config.percent}L * n_words",
            )
        )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` per row, based on its own text.

    Null text has zero words. Rows without a match get empty arrays and are not contaminated.
    """
    overlaps = find_overlaps(docs, benchmark, config).drop("n_words")
    row_bytes_expr = "64 + 4 * size(hit_words) + 24 * size(item_ids) + octet_length(array_join(item_ids, ''))"
    word_counts = select_columns(
        docs,
        "doc_id",
        doc=DOC_KEY,
        n_words=f"bigint(if(text IS NULL, 0, size({WORDS_EXPR})))",
    )
    return select_columns(
        word_counts.join(broadcast_if_small(overlaps, row_bytes_expr), "doc", "left"),
        "doc_id",
        "n_words",
        hit_words="coalesce(hit_words, array())",
        item_ids="coalesce(item_ids, array())",
        contaminated="coalesce(contaminated, false)",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, config).filter("contaminated").select("doc")
    )
    return filter_by_keys(docs, DOC_KEY, contaminated_keys, "left_anti")


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct ``window`` (space-joined words) with its ``length`` and the ids of the items containing it."""
    items = select_columns(
        benchmark, item_id="string(item_id)", words=WORDS_EXPR
    ).filter("size(words) > 0")
    length_expr = f"least(size(words), {config.window_words})"
    starts = with_columns(
        items,
        length=length_expr,
        start=f"explode(sequence(1, size(words) - {length_expr} + 1))",
    )
    windows = select_columns(
        starts,
        "item_id",
        "length",
        window="array_join(slice(words, start, length), ' ')",
    )
    return windows.groupBy("window", "length").agg(
        collect_set("item_id").alias("item_ids")
    )


def _shingle_hash_expr(size_expr: str, max_size: int) -> str:
    """Build a SQL expression that hashes ``size_expr`` words starting at ``place``; ``xxhash64`` ignores nulls."""
    word_exprs = (
        f"if({size_expr} > {offset}, get(words, place + {offset}), NULL)"
        for offset in range(max_size)
    )
    return f"xxhash64({', '.join(word_exprs)})"


def _explode_shingles(tokenized: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per document, position and shingle size. Sizes differ only if an item is shorter than a shingle."""
    # Passing the key through a generator makes Spark compute it once instead of once per position.
    with_sizes = tokenized.selectExpr(
        inline_rows(
            {"doc": "doc", "words": "words", "size": str(size)} for size in sizes
        )
    )
    positions = "if(size(words) >= size, sequence(0, size(words) - size), NULL)"
    return with_columns(
        with_columns(with_sizes, place=f"explode({positions})"),
        shingle=_shingle_hash_expr("size", max(sizes)),
    )


def _with_rarest_shingle(
    windows: DataFrame,
    corpus_shingles: DataFrame,
    config: OverlapConfig,
    workspace: Workspace,
) -> DataFrame:
    """Add each window's prefix: the ``shingle`` with the lowest corpus ``frequency``, and its ``offset``.

    Windows with a shingle that is missing from the corpus cannot match and are dropped.
    """
    size = f"least(length, {config.shingle_words})"
    starts = select_columns(windows, "window", "length", words="split(window, ' ')")
    starts = with_columns(starts, place=f"explode(sequence(0, size(words) - {size}))")
    shingles = workspace.save(
        select_columns(
            starts,
            "window",
            offset="place",
            shingle=_shingle_hash_expr(size, config.shingle_words),
        )
    )

    distinct_shingles = workspace.save(shingles.select("shingle").distinct())
    if fits_broadcast(distinct_shingles, "16"):
        counts = (
            corpus_shingles.join(broadcast(distinct_shingles), "shingle", "left_semi")
            .groupBy("shingle")
            .count()
        )
    else:
        # Aggregate before joining so that frequent shingles are combined map-side, ahead of the shuffle.
        counts = distinct_shingles.join(
            corpus_shingles.groupBy("shingle").count(), "shingle", "left"
        )
    with_counts = shingles.join(workspace.save(counts), "shingle", "left")
    rarest = with_counts.groupBy("window").agg(
        *named(rarest="min(struct(coalesce(count, 0) AS frequency, shingle, offset))")
    )
    return windows.join(
        rarest.select("window", "rarest.*").filter("frequency > 0"), "window"
    )


def _find_candidate_spans(
    tokenized: DataFrame, shingles: DataFrame, windows: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the spans that match a prefix and lie within their document, with their words as ``window``.

    Windows with the same prefix, offset and length yield the same span, which bounds the candidates per shingle.
    """
    prefixes = workspace.save(windows.select("shingle", "offset", "length").distinct())
    in_bounds = "length <= n_words AND place - offset BETWEEN 0 AND n_words - length"
    shingles = with_columns(shingles, n_words="bigint(size(words))")
    if fits_broadcast(prefixes, "32"):
        spans = with_columns(
            shingles.join(broadcast(prefixes), "shingle").filter(in_bounds),
            start="place - offset",
        )
    else:
        prefix_index = windows.groupBy("shingle", "frequency").agg(
            *named(proposed="collect_set((offset, length))")
        )
        matches = salted_join(
            shingles.drop("words"),
            workspace.save(prefix_index),
            "shingle",
            uses="frequency",
        )
        matches = matches.selectExpr(
            "doc", "n_words", "place", "inline(proposed)"
        ).filter(in_bounds)
        spans_by_doc = matches.groupBy("doc", "n_words").agg(
            *named(spans="collect_set((place - offset AS start, length))")
        )
        spans = tokenized.join(spans_by_doc, "doc").selectExpr("*", "inline(spans)")
    return select_columns(
        spans,
        "doc",
        "n_words",
        "start",
        "length",
        window="concat_ws(' ', slice(words, start + 1, length))",
    )
