"""Halton coordinates as stateless expressions of an index (J. H. Halton, 1960).

The radical inverse reflects an index's digits about the radix point: in base 2, 110 becomes 0.011.
The digits are split into a *head* (as many low-order digits as a double represents exactly) and a
*tail* (the remaining digits of a bigint). Each part is reversed as an integer, several digits at a
time, using a lookup table that Catalyst constant-folds. Division is deferred to the end. This
avoids accumulated rounding error and per-row string or array allocation.

The functions take the name of an integer column and return null for a null or negative index.
"""

from functools import cache
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The bases of the two-dimensional sequence.
X_BASE = 2
Y_BASE = 3

MAX_TABLE_SIZE = 256
MAX_STRATA = 1000


def halton_point(index_col: str) -> tuple[Column, Column]:
    """Return the index's ``x`` and ``y`` coordinates in the unit square."""
    return radical_inverse(index_col, X_BASE), radical_inverse(index_col, Y_BASE)


def radical_inverse(index_col: str, base: int) -> Column:
    """Return the radical inverse of the index, a coordinate between 0 and 1.

    The result is correctly rounded for all indices in base 2 and for indices below 3^33 in base 3.
    Beyond that it may be off by one unit in the last place (ULP).
    """
    head_digits, tail_digits = _digit_counts(base)
    head, tail = _reversed_parts_sql(index_col, base)
    return expr(f"({head} + {tail} / {base**tail_digits}D) / {base**head_digits}D")


def exact_sort_keys(index_col: str, base: int) -> list[Column]:
    """Return sort keys that order indices by exact coordinate, even when the doubles are equal."""
    return [expr(part) for part in _reversed_parts_sql(index_col, base)]


def stratum(index_col: str, base: int, n_strata: int) -> Column:
    """Return the exact coordinate's zero-based bin among ``n_strata`` equal bins of [0, 1)."""
    if not 1 <= n_strata <= MAX_STRATA:
        raise ValueError(f"strata must lie between 1 and {MAX_STRATA}, not {n_strata}")
    head_digits, tail_digits = _digit_counts(base)
    head, tail = (
        f"{n_strata} * bigint({part})" for part in _reversed_parts_sql(index_col, base)
    )
    return expr(
        f"int(({head} + {tail} div {base**tail_digits}L) div {base**head_digits}L)"
    )


def _floor_log(limit: int, base: int) -> int:
    """Return the largest k such that base^k <= limit."""
    return next(k for k in count() if base ** (k + 1) > limit)


def _digit_counts(base: int) -> tuple[int, int]:
    """Return the number of digits in the head and in the tail."""
    if not 2 <= base <= MAX_TABLE_SIZE:
        raise ValueError(f"base must lie between 2 and {MAX_TABLE_SIZE}, not {base}")
    head_digits = _floor_log(2**53, base)
    return head_digits, _floor_log(2**63 - 1, base) + 1 - head_digits


def _reversed_parts_sql(index_col: str, base: int) -> tuple[str, str]:
    """Build SQL for the digit-reversed head and tail, as integer-valued doubles."""
    column = "`" + index_col.replace("`", "``") + "`"
    head_digits, tail_digits = _digit_counts(base)
    head = _reversed_digits_sql(column, base, 0, head_digits)
    tail = _reversed_digits_sql(column, base, head_digits, head_digits + tail_digits)
    return (
        f"CASE WHEN {column} >= 0 THEN {head} END",
        f"CASE WHEN {column} >= {base**head_digits}L THEN {tail} WHEN {column} >= 0 THEN 0D END",
    )


def _reversed_digits_sql(column: str, base: int, start: int, stop: int) -> str:
    """Build SQL for the number formed by reversing digits ``start`` through ``stop - 1``."""
    step = _floor_log(MAX_TABLE_SIZE, base)
    terms = []
    for offset in range(start, stop, step):
        width = min(step, stop - offset)
        if base == 2:
            group_sql = f"int(shiftright(bigint({column}), {offset}) & {2**width - 1})"
        else:
            group_sql = f"int({column} div {base**offset}L % {base**width})"
        place_value = base ** (stop - offset - width)
        terms.append(
            f"get({_digit_reversal_table_sql(base, width)}, {group_sql}) * {place_value}D"
        )
    mid = (len(terms) + 1) // 2
    if terms[mid:]:
        # Most indices are small, so skip the high-order digit groups when they are all 0.
        high_order_sql = " + ".join(terms[mid:])
        terms[mid:] = [
            f"if({column} < {base ** (start + mid * step)}L, 0D, {high_order_sql})"
        ]
    return " + ".join(terms)


@cache
def _digit_reversal_table_sql(base: int, width: int) -> str:
    """Build SQL for a constant array mapping each ``width``-digit number to its digit reversal."""
    table = [0]
    for _ in range(width):
        table = [prefix * base + digit for digit in range(base) for prefix in table]
    return f"CAST(split('{','.join(map(str, table))}', ',') AS array<double>)"
