"""Parse and validate holdings and conversions from branch CSV files with inconsistent headers.

Each validator checks every row from ``split_records``: ``file_problem`` holds the file-level rejection reason and
``record_problem`` the record-level one. No row is dropped without first being assigned a reason.
"""

from pyspark.sql import DataFrame

from offerloom.catalog import CUSTOMER_PRODUCT_KEY, FLAG_COLUMNS, PRODUCTS
from offerloom.functions.arithmetic import indicator
from offerloom.functions.cleaning import (
    decimal_number,
    is_month,
    is_full_match,
    month_text,
    product_code_of,
)
from offerloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    named,
    select_columns,
)
from offerloom.sources.landed import split_records
from offerloom.sources.schemas import CUSTOMER_HEADERS, MONTH_HEADERS, PRODUCT_HEADERS

UNKNOWN_MONTH = "unknown"

# File-level and record-level checks shared by all file kinds. The first matching condition is the rejection reason.
_FILE_ERROR_CONDITIONS = {
    "unreadable": "column_count IS NULL",
    "no customer column": "NOT has_customer",
}
_RECORD_ERROR_CONDITIONS = {
    "wrong number of fields": "is_malformed",
    "bad customer id": "customer_id IS NULL",
}

_HOLDINGS_HEADERS = {
    "customer": CUSTOMER_HEADERS,
    "period": MONTH_HEADERS,
    "year": ["Year"],
    "month": ["Month"],
    "date": ["Date"],
    **{f"{code}_count": [f"{code}_count"] for code in PRODUCTS},
    **{f"{code}_held": [f"{code}_count", code] for code in PRODUCTS},
}
_CONVERSION_HEADERS = {"customer": CUSTOMER_HEADERS, "product": PRODUCT_HEADERS}


def _validate_records(
    records: DataFrame,
    value_exprs: dict[str, str],
    file_error_conditions: dict,
    record_error_conditions: dict,
) -> DataFrame:
    """Return each record's source metadata, customer ID, typed values and validation errors.

    The raw text is kept only for invalid records.
    """
    is_customer_id = is_full_match("customer_text", "[0-9]{1,18}")
    validated = with_columns(
        with_columns(
            records,
            value_exprs,
            customer_id=f"if({is_customer_id}, bigint(customer_text), NULL)",
        ),
        file_problem=case_when(
            (condition, literal(reason))
            for reason, condition in file_error_conditions.items()
        ),
        record_problem=case_when(
            (condition, literal(reason))
            for reason, condition in record_error_conditions.items()
        ),
    )
    source_columns = ("file_id", "file_name", "loaded_at", "record_no")
    error_columns = ("file_problem", "record_problem")
    return select_columns(
        validated,
        *source_columns,
        "customer_id",
        *value_exprs,
        *error_columns,
        record="if(record_problem IS NULL, NULL, record)",
    )


def validate_holdings(files: DataFrame) -> DataFrame:
    """Parse and validate holdings files into records with ``customer_id``, ``month_period`` and a flag per product."""
    is_year_and_month = f"{is_full_match('year_text', '[0-9]{4}')} AND {is_full_match('month_text', '0?[1-9]|1[0-2]')}"
    is_date = f"{is_full_match('date_text', '[0-9]{4}-[0-9]{2}-[0-9]{2}')} AND try_cast(date_text AS DATE) IS NOT NULL"
    month_expr = case_when(
        [
            ("has_period", f"if({is_month('period_text')}, period_text, NULL)"),
            (
                "has_year AND has_month",
                f"if({is_year_and_month}, {month_text('year_text', 'month_text')}, NULL)",
            ),
            ("has_date", f"if({is_date}, left(date_text, 7), NULL)"),
        ],
        literal(UNKNOWN_MONTH),
    )
    records = split_records(files.filter("file_kind = 'holdings'"), _HOLDINGS_HEADERS)
    records = with_columns(
        records,
        {f"{code}_amount": decimal_number(f"{code}_held_text") for code in PRODUCTS},
    )
    # Any positive value in a count column counts as held, but a 0/1 flag column must be at least 1.
    value_exprs = {"month_period": month_expr} | {
        flag: indicator(f"if(has_{code}_count, {code}_amount > 0, {code}_amount >= 1)")
        for code, flag in FLAG_COLUMNS.items()
    }
    return _validate_records(
        records, value_exprs, _FILE_ERROR_CONDITIONS, _RECORD_ERROR_CONDITIONS
    )


def validate_conversions(files: DataFrame) -> DataFrame:
    """Parse and validate conversion files into records with ``customer_id`` and ``product_code``."""
    return _validate_records(
        split_records(files.filter("file_kind = 'conversions'"), _CONVERSION_HEADERS),
        {"product_code": product_code_of("product_text")},
        _FILE_ERROR_CONDITIONS | {"no product column": "NOT has_product"},
        _RECORD_ERROR_CONDITIONS | {"unknown product": "product_code IS NULL"},
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records with no file-level or record-level error."""
    return validated.filter("file_problem IS NULL AND record_problem IS NULL")


def get_rejected_files(validated: DataFrame) -> DataFrame:
    """Return the files that failed file-level validation, with the rejection reason."""
    return select_columns(
        validated.filter("file_problem IS NOT NULL"),
        "file_id",
        "file_name",
        reason="file_problem",
    ).distinct()


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records from accepted files, with their raw text and rejection reason."""
    rejected = validated.filter(
        "file_problem IS NULL AND record_problem IS NOT NULL AND record_no IS NOT NULL"
    )
    return select_columns(
        rejected, "file_id", "record_no", "record", reason="record_problem"
    )


def deduplicate_conversions(validated: DataFrame) -> DataFrame:
    """Deduplicate valid conversions by customer and product, adding the record count and first source file ID."""
    aggregates = named(record_count="count(*)", first_file_id="min(file_id)")
    return get_valid_records(validated).groupBy(*CUSTOMER_PRODUCT_KEY).agg(*aggregates)
