"""Mix sources to target weights by Poisson resampling, using only DataFrame operations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pi,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.rows import pack_row, unpack_row, utf8
from tallymill.operators.joins import broadcast_if_small, null_safe_join
from tallymill.operators.ordering import sort_by_key
from tallymill.operators.ranges import expand_ranges
from tallymill.sources.scratch import ScratchTables

# Above this mean, exp(-mean) nears underflow and a row's copies are worth splitting across tasks.
_LARGE_MEAN = 500


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    scale: float = 1.0,
) -> DataFrame:
    """Return ``source, n_bytes, share, rate``: each source's target share and sampling rate.

    Shares are measured in UTF-8 bytes of ``text``, for an output ``scale`` times the input size.
    They are proportional to ``weights``, and unlisted sources get zero. Without weights they are
    proportional to ``n_bytes ** (1 / temperature)``, which upsamples small sources. Null is treated
    as a regular source. The share of a missing or zero-byte source is redistributed to the others.
    """
    if not all(
        0 <= value < float("inf") for value in [scale, *(weights or {}).values()]
    ):
        raise ValueError("weights and scale must be finite and not negative")
    if not temperature > 0:
        raise ValueError("the temperature must be positive")
    spark = docs.sparkSession
    scratch = ScratchTables(docs.sparkSession, "source-sizes")
    sizes = docs.groupBy("source").agg(F.sum(octet_length(utf8())).alias("n_bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n_bytes", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
        weighted = null_safe_join(sizes, weights_df, ["source"], "left")
    effective_weight = expr("if(n_bytes > 0, coalesce(weight, 0D), 0D)")
    weighted = scratch.keep(weighted.withColumn("weight", effective_weight))
    total_bytes, total_weight = weighted.agg(F.sum("n_bytes"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1)
    rate = share * scale * (total_bytes or 0) / greatest("n_bytes", lit(1))
    return weighted.select(
        "source", "n_bytes", share.alias("share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the result globally.

    ``rates`` has one ``source, rate`` row per source, giving the mean number of copies. Sources
    without a positive rate are dropped. Adds a 1-based ``copy`` index and ``shuffle_key``, the sort
    key of the result. Both derive from hashes of ``doc_id``, ``source``, ``text`` and the seed, so
    the output is deterministic across reruns, task retries and partitionings. Nulls and empty texts
    get no special handling, and duplicate rows get identical draws.
    """
    row_hash = xxhash64(lit(seed), "doc_id", "source", "text")
    positive_rates = rates.filter("rate > 0").select("source", "rate")
    rows = pack_row(docs, source=col("source"), identity=row_hash)
    uniform = (shiftrightunsigned("identity", 12) + 0.5) / 2**52
    sampled = null_safe_join(
        rows, broadcast_if_small(positive_rates), ["source"]
    ).select(
        "row", "identity", poisson_quantile(uniform, col("rate")).alias("n_copies")
    )
    if positive_rates.filter(col("rate") > _LARGE_MEAN).isEmpty():
        copies = sampled.selectExpr(
            "*", "explode(sequence(0L, n_copies)) AS copy"
        ).filter("copy > 0")
    else:
        expanded = expand_ranges(sampled.withColumn("none", lit(0)), "none", "n_copies")
        copies = expanded.withColumnRenamed("idx", "copy")
    keyed = copies.select(
        "row", "copy", xxhash64("identity", "copy").alias("shuffle_key")
    )
    return unpack_row(sort_by_key(keyed, ["shuffle_key"]), "copy", "shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    The PMF is summed over nine standard deviations on each side of the mean, beyond which it is
    negligible in double precision. For a large mean, Stirling's series gives the first term.
    """
    half_width = 9 * sqrt(mean) + 12
    low = when(mean > _LARGE_MEAN, floor(mean - half_width)).otherwise(0).cast("bigint")
    stirling = (
        low * log(mean / low) + low - mean - log(2 * pi() * low) / 2 - 1 / (12 * low)
    )
    pmf = exp(when(low > 0, stirling).otherwise(-mean))

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return struct(count.alias("count"), pmf.alias("mass"), cdf.alias("total"))

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        next_pmf = acc["mass"] * mean / count
        next_state = make_state(count, next_pmf, acc["total"] + next_pmf)
        return when(acc["total"] < probability, next_state).otherwise(acc)

    counts = sequence(low + 1, ceil(mean + half_width))
    return aggregate(counts, make_state(low, pmf, pmf), accumulate_cdf)["count"]
