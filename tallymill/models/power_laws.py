"""Fit power laws by log-log least squares using Spark's regression aggregates."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tallymill.functions.arithmetic import PI_SCALE, ratio
from tallymill.operators.ranges import expand_ranges, tally_ranges, filter_valid_ranges
from tallymill.operators.vocabulary import frequency_levels


def zipf_fit(counts: DataFrame, by: list[str]) -> DataFrame:
    """Regress ln(count) on ln(rank), returning ``by, n_distinct, slope, intercept, r_squared``.

    Words with equal counts occupy consecutive ranks, so ranks are derived from the frequency levels
    without sorting the vocabulary. The fit is null for a group with a single frequency level.
    """
    frequency_window = Window.partitionBy(by).orderBy(desc("n"))
    levels = frequency_levels(counts, by).withColumn(
        "ranks_before", F.sum("n_distinct").over(frequency_window) - col("n_distinct")
    )
    ranked = expand_ranges(levels, "ranks_before", "n_distinct")
    observations = ranked.select(*by, "n", log("idx").alias("x"), log("n").alias("y"))
    return observations.groupBy(by).agg(
        count("*").alias("n_distinct"), *_regression_columns("n")
    )


def convergence_rate_fit(ranges: DataFrame) -> DataFrame:
    """Regress ln(pi estimation error) on ln(range size), returning ``n_ranges, slope, intercept``.

    Random points would give a slope of -1/2; Halton points come closer to -1. The fit is null
    unless there are at least two distinct range sizes.
    """
    counts = tally_ranges(filter_valid_ranges(ranges), ["range_id", "range_size"])
    error = F.abs(ratio(scale=PI_SCALE) - math.pi)
    observations = counts.withColumns({"x": log("range_size"), "y": log(error)})
    fit = observations.agg(
        count("*").alias("n_ranges"), *_regression_columns("range_size")
    )
    return fit.drop("r_squared")


def _regression_columns(col_name: str) -> list[Column]:
    """Return aggregates that regress ``y`` on ``x`` and are null if ``col_name`` is constant.

    The exact min/max check prevents floating-point noise from producing a spurious fit.
    """
    has_variance = F.min(col_name) < F.max(col_name)
    aggs = {"slope": regr_slope, "intercept": regr_intercept, "r_squared": regr_r2}
    return [when(has_variance, agg("y", "x")).alias(name) for name, agg in aggs.items()]
