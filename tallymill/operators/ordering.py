"""Global sort and top-k per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tallymill.session import task_count


def sort_by_key(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally by ``keys`` in ascending order, with nulls first and strings by UTF-8 bytes.

    Ties are broken by input partition ID, so rows with a skewed key are spread across adjacent
    partitions instead of being sorted by a single task. Spark chooses the number of partitions
    unless ``num_partitions`` is given.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    sort_cols = [*keys, "_origin"]
    if num_partitions is None:
        return tagged.orderBy(sort_cols).drop("_origin")
    return (
        tagged.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(sort_cols)
        .drop("_origin")
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    No task receives a whole group: Spark limits each input partition to ``k`` rows per group before
    the shuffle. If ``k`` is too large for that optimization, salted subgroups are limited first.
    """

    def take_top_k(
        input_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return input_df.withColumn(rank_col, row_number().over(window)).filter(
            col(rank_col) <= k
        )

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), lit(task_count(spark)))
        df = take_top_k(df, [*by, salt]).drop(rank_col)
    return take_top_k(df, by)
