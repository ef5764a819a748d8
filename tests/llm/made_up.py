"""Synthetic test data generators and reference implementations shared by the operator tests."""

import math
import random
import string
from collections.abc import Iterable

DOCS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
# Names that the operators use for their own intermediate or result columns.
CONFLICTING_COLUMNS = "key whole listed payload row_hash copies doc node bucket words lines removed path slot shard rate score n".split()


def words(count: int, seed: int, alphabet: str = string.ascii_lowercase) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(count: int, seed: int, alphabet: str = string.ascii_lowercase) -> str:
    return " ".join(words(count, seed, alphabet))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    tokens, rng = text.split(" "), random.Random(seed)
    for replacement in words(num_edits, seed + 1_000_000):
        tokens[rng.randrange(len(tokens))] = replacement
    return " ".join(tokens)


def table(spark, rows: Iterable[tuple], schema: str = DOCS_SCHEMA):
    return spark.createDataFrame(list(rows), schema).coalesce(2).checkpoint()


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS),
        "map('a', 1) AS `odd.name`",
    )


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def has_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))


def make_invalid_vectors(dim: int) -> list:
    """Return vectors that are null, empty or of the wrong dimension, or contain a null, non-finite or huge value."""
    invalid_values = [None, math.nan, math.inf, -math.inf, 3e38]
    return [
        None,
        [],
        [1.0] * (dim + 1),
        *([0.5] * (dim - 1) + [value] for value in invalid_values),
    ]
