"""Single-month snapshots with one row per customer, used as input to clustering and look-alike search."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType

from offerloom.catalog import FLAG_COLUMNS
from offerloom.functions.cleaning import finite_or_null, is_month
from offerloom.functions.sql import (
    with_columns,
    make_unique_names,
    literal,
    named,
    select_columns,
    quoted,
)
from offerloom.operators.feature_groups import NON_FEATURE_COLUMNS
from offerloom.operators.holdings import clean_holdings, select_holding_flags, in_month
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.reshape import (
    get_first_per_key,
    bitmask_contains,
    left_join_all,
    product_bitmask,
    union_all,
)
from offerloom.sources.schemas import CATEGORY_COLUMNS

# Measure columns per source. Numeric identifiers such as phone numbers and merchant codes are excluded.
PROFILE_MEASURES = (
    "age",
    "risk_profile_score",
    "monthly_income_proxy",
    "days_since_last_login",
    "campaign_exposure_count_90d",
    "products_ignored_count_90d",
)
LOGIN_MEASURES = (
    "days_since_last_login",
    "login_count_30d",
    "login_count_90d",
    "preferred_login_hour",
)
LEDGER_MEASURES = (
    "average_ticket_size",
    "total_txn_count",
    "p99_value",
    "total_credit_amount",
    "total_debit_amount",
    "upi_txn_count",
    "avg_monthly_balance_proxy",
    "mcc_diversity_count",
    "days_since_last_txn",
)

_FLAGS = FLAG_COLUMNS.values()


@dataclass(frozen=True)
class SnapshotColumns:
    """Per-source mappings from snapshot column name to source column name."""

    profile: Mapping[str, str]
    logins: Mapping[str, str]
    ledger: Mapping[str, str]

    @classmethod
    def of(
        cls, profile: Iterable[str], logins: Iterable[str], ledger: Iterable[str]
    ) -> "SnapshotColumns":
        """Prefix behavioural columns with ``digital_`` or ``txn_``, appending an underscore on name collisions."""
        used_names = [*NON_FEATURE_COLUMNS, *_FLAGS]
        renamed = {}
        for prefix, names in {
            "digital_": list(logins),
            "txn_": list(ledger),
            "": list(profile),
        }.items():
            renamed[prefix] = dict(
                zip(
                    make_unique_names((prefix + name for name in names), used_names),
                    names,
                )
            )
            used_names += renamed[prefix]
        return cls(renamed[""], renamed["digital_"], renamed["txn_"])


STANDARD_COLUMNS = SnapshotColumns.of(
    (*PROFILE_MEASURES, *CATEGORY_COLUMNS), LOGIN_MEASURES, LEDGER_MEASURES
)


@dataclass(frozen=True)
class CustomerTables:
    """Customer source tables other than holdings, and the columns a snapshot selects from them."""

    demographics: DataFrame
    logins: DataFrame
    ledger: DataFrame
    columns: SnapshotColumns = STANDARD_COLUMNS
    are_bucketed: bool = False

    def with_all_columns(self, excluded: Iterable[str]) -> "CustomerTables":
        """Select all numeric columns and demographic string columns, except those excluded by source or snapshot name."""
        excluded = {name.lower() for name in ("customer_id", "month_period", *excluded)}

        def get_eligible_columns(
            df: DataFrame, prefix: str, *data_types: type
        ) -> list[str]:
            names = (
                field.name
                for field in df.schema
                if isinstance(field.dataType, data_types)
            )
            return [
                name
                for name in names
                if not excluded & {name.lower(), prefix + name.lower()}
            ]

        columns = SnapshotColumns.of(
            get_eligible_columns(self.demographics, "", NumericType, StringType),
            get_eligible_columns(self.logins, "digital_", NumericType),
            get_eligible_columns(self.ledger, "txn_", NumericType),
        )
        return replace(self, columns=columns)

    def until(self, month: str) -> "CustomerTables":
        """Filter out rows after ``month``. Rows with a null or invalid month are kept."""
        cutoff_filter = f"NOT coalesce(month_period > {literal(month)} AND {is_month('month_period')}, false)"
        logins_df = self.logins.filter(
            f"date_of_login IS NULL OR date_of_login <= last_day(date({literal(month)}))"
        )
        demographics_df = self.demographics.filter(cutoff_filter)
        ledger_df = self.ledger.filter(cutoff_filter)
        return replace(
            self, demographics=demographics_df, logins=logins_df, ledger=ledger_df
        )

    def snapshot(self, holdings_df: DataFrame, month: str | None = None) -> DataFrame:
        """Return the customers of the latest holdings month, with that month's demographics and their average behaviour.

        If ``month`` is given, build the snapshot as of that month, or as of the latest month if it has no holdings.
        If the month has no demographics at all, fall back to each customer's first row from any month.
        """
        sort_order = expr(
            f"struct(month_period <=> {literal(month)}, month_period)"
        ).desc()
        month_row = (
            select_columns(clean_holdings(holdings_df), "month_period")
            .orderBy(sort_order)
            .first()
        )
        if month_row is None:
            return self.describe(
                select_holding_flags(in_month(holdings_df, None)), None
            )
        snapshot_month = month_row.month_period
        has_demographics = not self.demographics.filter(
            f"month_period = {literal(snapshot_month)}"
        ).isEmpty()
        return (self.until(snapshot_month) if month else self).in_month(
            holdings_df, snapshot_month, has_demographics
        )

    def in_month(
        self, holdings_df: DataFrame, month: str, has_demographics: bool
    ) -> DataFrame:
        """Build the snapshot for one of the months returned by ``get_holding_months``."""
        demographics_df = self.demographics.filter(
            f"month_period = {literal(month)}" if has_demographics else "true"
        )
        return replace(self, demographics=demographics_df).describe(
            select_holding_flags(in_month(holdings_df, month)), month
        )

    def snapshot_per(self, group_column: str, holdings_df: DataFrame) -> DataFrame:
        """Snapshot each group at its own latest month. ``group_column``, e.g. ``dataset``, may have any cardinality."""
        agg_exprs = named(
            latest="max(struct(month_period, has_demographics))", weight="sum(weight)"
        )
        month_lookup = SkewAwareLookup(
            _compute_month_coverage(holdings_df, self.demographics, group_column)
            .groupBy(group_column)
            .agg(*agg_exprs),
            [group_column],
            "weight",
        )
        keys = ["customer_id", group_column]
        is_latest = "month_period = latest.month_period"
        flags_df = select_holding_flags(
            month_lookup.attach(clean_holdings(holdings_df)).filter(is_latest),
            group_column,
        )
        demographics_df = month_lookup.attach(self.demographics).filter(
            f"{is_latest} OR NOT latest.has_demographics"
        )
        snapshot_df = replace(self, demographics=demographics_df).describe(
            flags_df, None, keys
        )
        return select_columns(
            with_columns(
                month_lookup.attach(snapshot_df), month_period="latest.month_period"
            ),
            *snapshot_df.columns,
        )

    def describe(
        self,
        flags_df: DataFrame,
        month: str | None,
        keys: Sequence[str] = ("customer_id",),
    ) -> DataFrame:
        """Join each customer's first flags row and first demographics row with their mean login and ledger measures.

        ``flags_df`` contains the keys, ``row_no`` and the flags. Flags and means share one aggregation, and so one
        shuffle. Tables bucketed by customer need no shuffle and are aggregated separately.
        """
        bitmask_df = select_columns(
            flags_df,
            *keys,
            row_no=f"coalesce(row_no, {2**63 - 1})",
            holdings=product_bitmask(_FLAGS),
        )
        sources, all_avg_exprs = [
            (bitmask_df, {"holdings": "min_by(holdings, row_no)"})
        ], {}
        for source_df, columns in (
            (self.logins, self.columns.logins),
            (self.ledger, self.columns.ledger),
        ):
            if avg_exprs := {name: f"avg({quoted(name)})" for name in columns}:
                sources.append(
                    (
                        select_columns(
                            source_df,
                            *keys,
                            **{
                                name: _finite_double_expr(columns[name])
                                for name in columns
                            },
                        ),
                        avg_exprs,
                    )
                )
                all_avg_exprs |= avg_exprs
        if not self.are_bucketed:
            sources = [
                (union_all(df for df, _ in sources), sources[0][1] | all_avg_exprs)
            ]
        customers_df, *behaviour_dfs = (
            df.filter("customer_id IS NOT NULL").groupBy(*keys).agg(*named(agg_exprs))
            for df, agg_exprs in sources
        )

        dtypes = dict(self.demographics.dtypes)
        profile_exprs = {
            name: (
                quoted(source)
                if dtypes[source] == "string"
                else _finite_double_expr(source)
            )
            for name, source in self.columns.profile.items()
        }
        profiles_df = select_columns(
            get_first_per_key(self.demographics, keys), *keys, **profile_exprs
        )
        joined_df = left_join_all(
            customers_df.filter("holdings IS NOT NULL"),
            [profiles_df, *behaviour_dfs],
            keys,
        )
        flag_exprs = {
            flag: bitmask_contains("holdings", slot) for slot, flag in enumerate(_FLAGS)
        }
        feature_exprs = {
            name: quoted(name) for name in (*profile_exprs, *all_avg_exprs)
        }
        return select_columns(
            joined_df,
            *keys,
            month_period=f"string({literal(month)})",
            **flag_exprs,
            **feature_exprs,
        )


def get_holding_months(
    holdings_df: DataFrame, demographics_df: DataFrame
) -> dict[str, bool]:
    """Map each calendar month with holdings, in ascending order, to whether it has demographics."""
    return dict(
        sorted(
            _compute_month_coverage(holdings_df, demographics_df)
            .select("month_period", "has_demographics")
            .collect()
        )
    )


def _compute_month_coverage(
    holdings_df: DataFrame, demographics_df: DataFrame, *group_columns: str
) -> DataFrame:
    holding_months_df = select_columns(
        clean_holdings(holdings_df), *group_columns, "month_period", held="true"
    )
    demographic_months_df = with_columns(
        demographics_df.select(*group_columns, "month_period"), held="false"
    )
    agg_exprs = named(
        has_holdings="bool_or(held)",
        has_demographics="bool_or(NOT held)",
        weight="count(*)",
    )
    return (
        holding_months_df.union(demographic_months_df)
        .groupBy(*group_columns, "month_period")
        .agg(*agg_exprs)
        .filter("has_holdings")
    )


def _finite_double_expr(column: str) -> str:
    return finite_or_null(f"double({quoted(column)})")
