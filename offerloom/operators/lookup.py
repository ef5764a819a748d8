"""Join a fact table with potentially skewed keys to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr

from offerloom.functions.sql import with_columns, named, select_columns, quoted
from offerloom.runtime import materialize

BROADCAST_BYTES = 32 * 1024 * 1024


class SkewAwareLookup:
    """A lookup table with one row per join key, materialized and sized once.

    The whole table is broadcast if it fits the broadcast budget. Otherwise, as many of the hottest keys as fit are
    broadcast and the rest use a shuffle join, where no key can then hold more than a small fraction of the fact rows.
    ``weight`` names the column with each key's fact row count, if keys are unevenly distributed.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], weight: str = "1"):
        observation = Observation()
        row_struct = f"struct({', '.join(map(quoted, table.columns))})"
        metrics = named(
            rows="count(*)", widest=f"max(octet_length(to_json({row_struct})))"
        )
        self.table = materialize(table.observe(observation, *metrics))
        self.keys = list(keys)
        self._weight = weight
        num_rows = observation.get["rows"]
        max_row_bytes = observation.get["widest"]
        self._rows_that_fit = BROADCAST_BYTES // (max_row_bytes or 1)
        self.is_small = num_rows <= self._rows_that_fit

    def restrict(self, facts: DataFrame) -> DataFrame:
        """Semi-join ``facts`` to the lookup keys. A small lookup is broadcast to avoid shuffling ``facts``."""
        keys = self.table.select(self.keys)
        return facts.join(
            broadcast(keys) if self.is_small else keys, self.keys, "left_semi"
        )

    def attach(self, facts: DataFrame) -> DataFrame:
        """Left-join the lookup's non-key columns onto ``facts``; unmatched rows get nulls."""
        if self.is_small:
            return facts.join(broadcast(self.table), self.keys, "left")

        value_columns = [name for name in self.table.columns if name not in self.keys]
        payload = f"struct({', '.join(map(quoted, value_columns))})"
        hot_rows = self.table.orderBy(
            expr(f"-bigint({self._weight})"), *self.keys
        ).limit(self._rows_that_fit)
        broadcast_joined = facts.join(
            broadcast(select_columns(hot_rows, *self.keys, heavy=payload)),
            self.keys,
            "left",
        )
        # Salt rows matched by the broadcast join so they spread across partitions and match nothing in the shuffle join.
        salted = with_columns(
            broadcast_joined, salt="if(heavy IS NULL, -1, spark_partition_id())"
        )
        joined = salted.join(
            select_columns(self.table, *self.keys, salt="-1", light=payload),
            [*self.keys, "salt"],
            "left",
        )
        return select_columns(
            joined,
            *facts.columns,
            **{
                name: f"coalesce(heavy, light).{quoted(name)}" for name in value_columns
            },
        )
