"""Parse and normalise raw values: numbers, flags, months, categories and product names."""

from offerloom.catalog import PRODUCT_NAMES
from offerloom.functions.sql import literal, in_list, map_value

ASCII_WHITE_SPACE = " \t\n\v\f\r"
TRUTHY_VALUES = ("Y", "YES", "TRUE", "1")
UNKNOWN = "UNKNOWN"
MISSING = "Missing"

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regex pattern."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def strip(text: str) -> str:
    """Strip leading and trailing ASCII whitespace; ``trim`` would leave tabs and line breaks."""
    return f"btrim({text}, {literal(ASCII_WHITE_SPACE)})"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def decimal_number(text: str) -> str:
    """Parse a decimal with optional surrounding whitespace, sign, point and exponent; null if invalid or not finite."""
    is_numeric = is_full_match(text, rf"\s*{_DECIMAL_PATTERN}\s*")
    return f"if({is_numeric}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def is_in_ignore_case(text: str, *values: str) -> str:
    """Check whether the text equals one of the upper-case values, ignoring case. Whitespace is not trimmed."""
    return in_list(f"upper({text})", values)


def is_truthy(flag: str) -> str:
    return is_in_ignore_case(flag, *TRUTHY_VALUES)


def is_month(text: str) -> str:
    """Check whether the text exactly matches the YYYY-MM format."""
    return is_full_match(text, "[0-9]{4}-(?:0[1-9]|1[0-2])")


def month_text(year: str, month: str) -> str:
    """Format a year and a month number as YYYY-MM."""
    return f"concat(lpad(string({year}), 4, '0'), '-', lpad(string({month}), 2, '0'))"


def to_month_period(date: str) -> str:
    return month_text(f"year({date})", f"month({date})")


def category_label(text: str) -> str:
    """Trim a category value, mapping null, empty and 'nan' to UNKNOWN."""
    return f"if(coalesce({strip(text)}, '') IN ('', 'nan'), '{UNKNOWN}', {strip(text)})"


def fill_missing_category(text: str) -> str:
    """Replace null with the 'Missing' category, leaving other values unchanged."""
    return f"coalesce({text}, '{MISSING}')"


def product_code_of(text: str) -> str:
    """Map a product code or name to its catalog code, ignoring case and surrounding whitespace; null if unknown."""
    code_by_alias = {
        alias.upper(): code
        for code, name in PRODUCT_NAMES.items()
        for alias in (code, name)
    }
    return map_value(f"upper({strip(text)})", code_by_alias)
