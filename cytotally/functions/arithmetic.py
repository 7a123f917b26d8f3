"""Rounding expressions that avoid floating-point representation error."""

_MAX_LONG = 2**63 - 1


def scaled_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Round ``scale * numerator / denominator`` to the nearest integer, with ties away from zero.

    The operands and all intermediate values are integers, so the result is exact. A zero denominator
    yields null. Slower decimal arithmetic is used only for numerators that would overflow 64 bits.
    """
    limit = _MAX_LONG // (2 * scale)
    doubled_ratio = (
        f"CASE WHEN {denominator} = 0 THEN NULL "
        f"WHEN {numerator} >= -{limit} AND {numerator} <= {limit} THEN ({numerator} * {2 * scale}) div {denominator} "
        f"ELSE (CAST({numerator} AS DECIMAL(32, 0)) * {2 * scale}) div {denominator} END"
    )
    return f"({doubled_ratio} - ({doubled_ratio}) div 2)"


def basis_points(count: str, total: str) -> str:
    """Compute ``count / total`` in basis points: 201 of 20,000 gives 101, i.e. 1.01%."""
    return scaled_ratio(count, total, 10_000)


def decimal_sum(column: str) -> str:
    """Sum an integer column as decimals, so the result is exact even beyond 64 bits."""
    return f"sum(CAST({column} AS DECIMAL(20, 0)))"


def rounded_mean(column: str) -> str:
    """Average an integer column, rounding exactly to 2 decimal places with ties away from zero."""
    return f"{scaled_ratio(decimal_sum(column), f'count({column})', 100)} / 100"


def round_half_even(value: str, decimals: int) -> str:
    """Round a double as NumPy does: scale it, round to the nearest integer with ties to even, and scale back."""
    return f"rint({value} * {10**decimals}) / {10**decimals}"
