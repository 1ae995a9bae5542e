"""Count rows by predicate result, merge partial counts, and compute ratio estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from tallymill.functions.arithmetic import checked_sum, ratio

TALLY_COLUMNS = ("n_inside", "n_outside")


def predicate_tally(
    df: DataFrame, predicate: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows where ``predicate`` is true and where it is false, ignoring nulls.

    Returns ``by, n_inside, n_outside``.
    """
    flagged_df = df.select(*by, predicate.alias("_flag"))
    n_inside = count_if("_flag")
    return flagged_df.groupBy(*by).agg(
        n_inside.alias("n_inside"), (count("_flag") - n_inside).alias("n_outside")
    )


def sum_by_key(
    df: DataFrame, keys: Sequence[str], values: Sequence[str] = ("n",)
) -> DataFrame:
    """Merge partial counts into 64-bit totals per key. Overflow fails the job."""
    return df.groupBy(*keys).agg(*(checked_sum(value).alias(value) for value in values))


def unpivot_tally(tally: DataFrame) -> DataFrame:
    """Unpivot ``n_inside, n_outside`` into two rows of ``is_inside, n``, including zero counts."""
    keys = [name for name in tally.columns if name not in TALLY_COLUMNS]
    return tally.select(
        *keys,
        expr("stack(2, true, n_inside, false, n_outside)").alias("is_inside", "n")
    )


def count_on_side(is_inside: bool) -> Column:
    """Return ``n`` where the ``is_inside`` column matches the given value, and null otherwise."""
    return when(col("is_inside") == is_inside, col("n"))


def ratio_estimate(
    tally: DataFrame, scale: float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of points inside, multiplied by ``scale``.

    Tallies are summed before dividing, so each is weighted by its number of points.

    Returns ``by, n_inside, n_outside, estimate``. The estimate is null if there are no points.
    """
    return sum_by_key(tally, by, TALLY_COLUMNS).withColumn(
        "estimate", ratio(scale=scale)
    )
