"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), used to train left-to-right models to infill.

Each text is split at two random token boundaries and its middle is moved to the end. A token is a run of ASCII letters
or any other single character. Boundaries are looked up in a learned rank index. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from offerloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    named,
    select_columns,
)
from offerloom.llm.frames import restore_input_columns
from offerloom.llm.rank_index import MAX_ERROR, RankIndex
from offerloom.llm.words import iter_chunks

PLAIN_FORMAT = "plain"
# Span order for each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those use the SPM format.

    ``prefix``, ``suffix`` and ``middle`` are the sentinel markers that precede each span. ``index_error`` is the maximum
    prediction error of the index in characters; it affects the number of index segments but never the result.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    index_error: int = 63

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("a percentage must lie between 0 and 100")
        if not 0 <= self.index_error <= MAX_ERROR:
            raise ValueError(f"index_error must lie between 0 and {MAX_ERROR}")
        markers = self.markers.values()
        has_overlap = any(
            a.endswith(b[:size])
            for a, b in product(markers, markers)
            for size in range(1, len(b))
        )
        if has_overlap or any(a in b for a, b in permutations(markers, 2)):
            raise ValueError(
                "markers must not contain or overlap one another, or texts could not be restored"
            )

    @property
    def markers(self) -> dict[str, str]:
        return {"prefix": self.prefix, "suffix": self.suffix, "middle": self.middle}


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to ``text`` and add the ``form``, ``n_tokens``, ``prefix_chars`` and ``middle_chars`` columns.

    Split points and format are derived from the seed and ``doc_id`` (or the text if the id is null), so duplicate rows
    get the same result. Equal split points give an empty middle. Text that is empty or contains a marker stays
    ``plain``, with null lengths; null text is treated as empty. Each text is indexed in full, regardless of length.
    """
    seeded_key = f"concat('{config.seed}:', coalesce(string(doc_id), text, ''))"
    rows = select_columns(
        docs,
        whole="struct(*)",
        text="coalesce(text, '')",
        digest=f"sha2({seeded_key}, 256)",
    )
    rows = with_columns(
        rows,
        {
            f"draw{n}": f"bigint(conv(substr(digest, {8 * n + 1}, 8), 16, 10))"
            for n in range(4)
        },
    )

    @arrow_udf("n_tokens bigint, start bigint, stop bigint")
    def find_splits(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        draws = np.column_stack([first_draw, second_draw])
        return pa.concat_arrays(
            [
                _compute_split_points(texts[chunk], draws[chunk], config.index_error)
                for chunk in iter_chunks(texts)
            ]
        )

    contains_marker = " OR ".join(
        f"contains(text, {literal(marker)})" for marker in config.markers.values()
    )
    format_cases = [
        (
            f"text = '' OR draw2 % 100 >= {config.percent} OR {contains_marker}",
            literal(PLAIN_FORMAT),
        ),
        (f"draw3 % 100 < {config.suffix_first_percent}", "'spm'"),
    ]
    rows = with_columns(
        rows.withColumn("cut", find_splits("text", "draw0", "draw1")),
        form=case_when(format_cases, "'psm'"),
    )

    span_exprs = {
        "prefix": "left(text, int(cut.start))",
        "middle": "substr(text, int(cut.start + 1), int(cut.stop - cut.start))",
        "suffix": "substr(text, int(cut.stop + 1))",
    }
    marked_spans = {
        name: f"{literal(marker)}, {span_exprs[name]}"
        for name, marker in config.markers.items()
    }
    text_cases = [
        (f"form = '{fmt}'", f"concat({', '.join(map(marked_spans.get, order))})")
        for fmt, order in FIM_FORMATS.items()
    ]
    return restore_input_columns(
        rows,
        text=case_when(text_cases, "text"),
        form="form",
        n_tokens="cut.n_tokens",
        prefix_chars=f"if(form = '{PLAIN_FORMAT}', NULL, cut.start)",
        middle_chars=f"if(form = '{PLAIN_FORMAT}', NULL, cut.stop - cut.start)",
    )


def with_restored_text(
    examples: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add a ``restored`` column with the original text, reconstructed from only ``text`` and ``form``."""

    def build_restore_expr(order: tuple[str, ...]) -> str:
        markers = [literal(config.markers[name]) for name in order]
        tails = [
            f"substr(text, instr(text, {marker}) + length({marker}))"
            for marker in markers
        ]
        span_exprs = [
            f"substring_index({tail}, {next_marker}, 1)"
            for tail, next_marker in zip(tails, markers[1:])
        ] + tails[-1:]
        return f"concat({', '.join(span_exprs[order.index(name)] for name in ('prefix', 'middle', 'suffix'))})"

    restored_expr = case_when(
        (
            (f"form = '{fmt}'", build_restore_expr(order))
            for fmt, order in FIM_FORMATS.items()
        ),
        "text",
    )
    return examples.drop("restored").select("*", *named(restored=restored_expr))


def _compute_split_points(
    texts: pa.Array, draws: np.ndarray, max_error: int
) -> pa.Array:
    """Return each text's token count and the character offsets of its two split points."""
    boundaries, first_tokens = _find_token_boundaries(texts)
    token_counts = np.diff(first_tokens)
    index = RankIndex.fit(boundaries, np.append(token_counts, 1), max_error)
    ranks = first_tokens[:-1, None] + np.sort(
        draws % (token_counts[:, None] + 1), axis=1
    )
    start, stop = (
        index.select(ranks[:, split]) - index.select(first_tokens[:-1])
        for split in (0, 1)
    )
    return pa.StructArray.from_arrays(
        [token_counts, start, stop], ["n_tokens", "start", "stop"]
    )


def _find_token_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character offset in the concatenated texts, and the index of each text's first token.

    Both arrays have a final entry marking the end of the last text.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join([*strings, " "]).encode("utf-32-le"), np.uint32)
    text_starts = np.cumsum([0, *map(len, strings)])
    lowercased = code_points | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_token_start = ~(is_letter & np.roll(is_letter, 1))
    is_token_start[text_starts] = True
    boundaries = np.flatnonzero(is_token_start)
    return boundaries, np.searchsorted(boundaries, text_starts)
