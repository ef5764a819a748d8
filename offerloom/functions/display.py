"""Format values and feature names for reports."""

from offerloom.functions.sql import map_value
from offerloom.presets import SHORT_NAMES

NOT_AVAILABLE = "NA"


def _to_decimal(number: str) -> str:
    return f"try_cast({number} AS DECIMAL(34, 9))"


def percentage(share: str) -> str:
    """Format 0.1234 as '12.3%' using decimal half-even rounding; null becomes 'NA'."""
    return f"coalesce(format_number(bround({_to_decimal(share)} * 100, 1), '0.0') || '%', '{NOT_AVAILABLE}')"


def whole_number(number: str) -> str:
    """Format 1234.4 as '1,234' using decimal half-even rounding; null becomes 'NA'."""
    formatted_decimal = f"format_number(bround({_to_decimal(number)}, 0), 0)"
    return (
        f"coalesce({formatted_decimal}, format_number({number}, 0), '{NOT_AVAILABLE}')"
    )


def shorten_feature_name(feature: str) -> str:
    return f"coalesce({map_value(feature, SHORT_NAMES)}, replace({feature}, ' holding rate', ' holding'))"
