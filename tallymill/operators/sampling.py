"""Deterministic sampling based on the Halton point of an integer key. No seed is needed."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, floor, log2, try_divide

from tallymill.functions.halton import (
    X_BASE,
    Y_BASE,
    exact_sort_keys,
    radical_inverse,
    stratum,
)
from tallymill.operators.joins import broadcast_if_small, null_safe_join
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.words import word_count
from tallymill.session import materialize

BANDS_PER_HALVING = 16


def in_halton_box(index_col: str, width: Fraction, height: Fraction) -> Column:
    """Return whether the index's exact Halton point has ``x < width`` and ``y < height``."""
    return (stratum(index_col, X_BASE, width.denominator) < width.numerator) & (
        stratum(index_col, Y_BASE, height.denominator) < height.numerator
    )


def halton_sample(
    df: DataFrame, index_col: str, by: Sequence[str], sample_size: int
) -> DataFrame:
    """Select the ``sample_size`` distinct indices with the smallest Halton ``x`` in each group.

    Returns ``index_col, by, place, x``.

    To avoid shuffling all indices, a first pass finds which narrow bands of ``x`` each group
    occupies. The lowest ``sample_size`` bands contain at least that many distinct indices, so only
    rows in those bands are deduplicated and ranked.
    """
    band = floor(
        log2(radical_inverse(index_col, X_BASE) + 2.0**-64) * BANDS_PER_HALVING
    )
    banded = df.filter(col(index_col) >= 0).select(index_col, *by, band.alias("_band"))
    lowest_bands = top_k_per_group(
        banded.drop(index_col).distinct(), by, ["_band"], sample_size
    ).drop("place")
    filtered = null_safe_join(
        banded,
        broadcast_if_small(materialize(lowest_bands)),
        lowest_bands.columns,
        "left_semi",
    )

    candidates = filtered.drop("_band").distinct()
    sample = top_k_per_group(
        candidates, by, exact_sort_keys(index_col, X_BASE), sample_size
    )
    return sample.withColumn("x", radical_inverse(index_col, X_BASE))


def sampled_word_count(
    df: DataFrame, is_sampled: Column, text_col: str = "line_text"
) -> DataFrame:
    """Count words in the sample and extrapolate to all rows, as ``word, n_sampled, n_estimate``."""
    scale = df.agg(try_divide(count("*"), count_if(is_sampled))).scalar()
    return word_count(df.filter(is_sampled), text_col).select(
        "word", col("n").alias("n_sampled"), (col("n") * scale).alias("n_estimate")
    )
