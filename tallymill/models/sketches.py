"""Text sketches whose memory footprint is independent of vocabulary size.

``tokens`` is a DataFrame with one ``word`` row per occurrence, as returned by ``tokenize``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.arithmetic import checked_sum

# 2^14 registers: 8 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# Pre-merge frequent-word sketches into this many groups so that no single task merges them all.
MERGE_GROUPS = 1024


def build_vocabulary_sketches(tokens: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``by, n_words, sketch`` with a HyperLogLog sketch of each group's distinct words."""
    return tokens.groupBy(*by).agg(
        count("*").alias("n_words"),
        hll_sketch_agg("word", HLL_PRECISION).alias("sketch"),
    )


def estimate_vocabulary_sizes(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches at the same or a coarser grain into ``by, n_words, distinct_estimate``."""
    return sketches.groupBy(*by).agg(
        checked_sum("n_words").alias("n_words"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def find_frequent_words(tokens: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters (``word, n_estimate, n_words``) in one pass using Misra-Gries sketches.

    Returns every word with a relative frequency of at least ``min_share``, and none below half of
    that. With m counters, the error is at most 3.5 / m of the token count, here a quarter of
    ``min_share``, so a threshold at three quarters of ``min_share`` satisfies both guarantees.
    """
    n_counters = math.ceil(4 * 3.5 / min_share)
    partial_sketches = (
        tokens.select("word", (spark_partition_id() % MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(
            count("*").alias("n_words"),
            expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
        )
    )
    # An ungrouped aggregate would fail on a partition that has no sketch to combine.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_words").alias("n_words"),
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    candidates = merged_sketch.select(
        inline(top_k).alias("word", "n_estimate"), "n_words"
    )
    return candidates.filter(col("n_estimate") >= col("n_words") * (0.75 * min_share))


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as rows of ``row, slot, n``.

    Counts are never underestimated. The probability of overestimating by more than a fraction ``e``
    of the token count is below ``(1 / (e * width)) ** depth``: by default, 0.2% for ``e = 0.0001``.
    Sketches with the same dimensions can be merged by summing ``n`` per row and slot.
    """

    width: int = 80_000
    depth: int = 3

    def build(self, tokens: DataFrame) -> DataFrame:
        """Build a sketch from tokens. Counters are aggregated map-side before the shuffle."""
        return (
            tokens.select(self._slots())
            .groupBy("row", "slot")
            .agg(count("*").alias("n"))
        )

    def look_up(self, sketch: DataFrame, words: DataFrame) -> DataFrame:
        """Return ``word, n_estimate, n_words`` for each distinct non-null ``word``."""
        probes = words.select("word").dropna().distinct().select("word", self._slots())
        n_words = sketch.filter(col("row") == 0).agg(checked_sum("n")).scalar()
        return (
            probes.join(sketch, ["row", "slot"], "left")
            .groupBy("word")
            .agg(F.min(zeroifnull("n")).alias("n_estimate"))
            .withColumn("n_words", n_words)
        )

    def _slots(self) -> Column:
        hashes = [xxhash64(lit(row), "word") for row in range(self.depth)]
        slots = array([pmod(word_hash, lit(self.width)) for word_hash in hashes])
        return posexplode(slots).alias("row", "slot")
