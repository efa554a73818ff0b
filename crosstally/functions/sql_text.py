"""Spark SQL string builders for catalog views and for expressions generated from code tables."""

from collections.abc import Iterable

from crosstally import codes

# Floating-point summation error: a few dozen ULPs of the total, plus an absolute floor for cancellation between terms.
_RELATIVE_GAP_NOISE = 4e-15
_LEAST_GAP_NOISE = 1e-10
# Cap the epsilon below the publishers' reporting precision, regardless of the size of the total.
_MAX_GAP_EPSILON = 1e-5


def literal_sql(value: str | int) -> str:
    """Render a value as a SQL literal. Braces are escaped so that it is safe to embed in a template."""
    if isinstance(value, int):
        return f"{value}L"
    escapes = {"\\": r"\\", "'": r"\'", "{": r"\173", "}": r"\175"}
    return f"'{value.translate(str.maketrans(escapes))}'"


def in_sql(column: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate for a column. ``values`` must not be empty."""
    return f"{column} IN ({', '.join(map(literal_sql, values))})"


def rounded_sql(value: str, places: int, noise: float | str) -> str:
    """Build SQL that rounds half away from zero, treating values within ``noise`` of the midpoint as ties.

    The low-order bits of a floating-point sum depend on summation order, and therefore on partitioning.
    With the built-in ``round``, those bits would make ties round nondeterministically.
    """
    scale = 10**places
    scaled_magnitude = f"floor((abs({value}) + double({noise})) * {scale} + 0.5D)"
    # Larger values have no precision left to round off. Adding zero normalizes negative zero.
    return f"if(abs({value}) < {2**53 // scale}D, signum({value}) * {scaled_magnitude} / {scale} + 0D, {value})"


def gap_sql(difference: str, total: str = "0") -> str:
    """Build SQL that rounds a difference from ``total`` to the precision used by checks."""
    epsilon = f"{_LEAST_GAP_NOISE} + {_RELATIVE_GAP_NOISE} * greatest(abs({total}), abs({difference}))"
    return rounded_sql(
        difference, codes.GAP_DECIMALS, f"least({epsilon}, {_MAX_GAP_EPSILON})"
    )


def status_sql(difference: str, tolerance: float = codes.TOLERANCE) -> str:
    """Build SQL for the check status: OK if the rounded difference is within tolerance. Null or NaN fails."""
    return (
        f"if(abs({difference}) <= {float(tolerance)}D, '{codes.OK}', '{codes.NOT_OK}')"
    )
