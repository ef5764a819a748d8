"""Arithmetic SQL expressions for scoring."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from offerloom.functions.sql import literal


def to_fixed_point(number: str) -> str:
    """Scale by 1e9 and round to a whole number, so floating-point summation order never affects ranking."""
    return f"rint(({number}) * 1e9)"


def round_to_nine_decimals(number: str) -> str:
    return f"({to_fixed_point(number)} / 1e9)"


def meets_threshold(number: str, threshold: float) -> str:
    """Check whether the number is at least the threshold, compared at nine decimal places."""
    return f"({to_fixed_point(number)} >= {to_fixed_point(literal(threshold))})"


def total(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or '0'})"


def weighted_sum(weights: Mapping[str, float]) -> str:
    return total(f"{literal(weight)} * {term}" for term, weight in weights.items())


def indicator(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def true_or_null(condition: str) -> str:
    """Return true if the condition is true, otherwise null, which ``count`` ignores."""
    return f"if({condition}, true, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def multiply_by_fraction(share: float, count: str) -> str:
    """Multiply a count by ``share``, keeping whole-number results exact: 0.07 * 100 is 7, not 7.000000000000001."""
    fraction = Fraction(str(share))
    return f"({fraction.numerator}D * ({count}) / {fraction.denominator}D)"


def min_max_scale(number: str, low: str, high: str) -> str:
    """Scale the number from [low, high] to [0, 1]; return 0 if the bounds are equal."""
    return safe_divide(f"double({number}) - {low}", f"double({high}) - {low}")


def clip(number: str, low: str, high: str) -> str:
    """Clip a non-null number to [low, high]; a null bound leaves that side unbounded."""
    return f"least(greatest({number}, {low}), {high})"


def zero_if_held(score: str) -> str:
    """Return 0 if the customer already holds the product, otherwise the score."""
    return f"if(has_product = 1, 0D, {score})"


def cosine(left: Sequence[str], right: Sequence[str]) -> str:
    """Compute the cosine similarity of two vectors of expressions: 0 if either is all zeros, null if they are empty."""
    if not left:
        return "CAST(NULL AS DOUBLE)"

    def dot(first: Sequence[str], second: Sequence[str]) -> str:
        return total(f"{a} * {b}" for a, b in zip(first, second))

    return safe_divide(
        dot(left, right), f"sqrt({dot(left, left)}) * sqrt({dot(right, right)})"
    )


def magnitude_bucket(number: str, per_unit: int = 1024) -> str:
    """Assign an order-preserving log-scale bucket, with ``per_unit`` buckets per natural log unit (0.1% wide by default).

    No scan of the data is needed. All finite doubles map to about three million buckets, and a typical numeric
    column uses a few thousand.
    """
    return f"if({number} = 0, 0D, signum({number}) * (floor(ln(abs({number})) * {per_unit}) + 800000D))"
