import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, spark_partition_id

from tallymill.operators.scans import (
    group_sum,
    preceding_max,
    median,
    preceding_non_null,
    running_sum,
    scan,
)
from tests.support import assert_rows, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def table(frame):
    """Skewed data: half the rows share one key, and ``mark`` is null across entire blocks."""
    rng = random.Random(1)
    records = [
        (
            rng.choice([7, 7, 7, None, None, rng.randrange(40)]),
            position,
            rng.randrange(-20, 50),
            position if position % 701 == 0 else None,
        )
        for position in range(3000)
    ]
    return frame(records, "key bigint, place bigint, value bigint, mark bigint")


@pytest.mark.parametrize("by", [["key"], []])
def test_scan_matches_window_functions(table, by):
    actual_df = scan(
        table,
        by,
        ["place"],
        so_far=running_sum("value"),
        total=group_sum("value"),
        peak=preceding_max("value"),
        last_value=preceding_non_null("value"),
        last_mark=preceding_non_null("mark"),
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = table.select(
        "*",
        F.sum("value").over(group_window.orderBy("place")),
        F.sum("value").over(group_window),
        F.max("value").over(preceding_window),
        lag("value").over(group_window.orderBy("place")),
        F.max("mark").over(preceding_window),
    )
    assert_rows(actual_df, rows(expected_df))


def test_scan_splits_skewed_key_across_partitions(table):
    result_df = scan(table, ["key"], ["place"], so_far=running_sum("value"))
    partition_ids = [
        row[0] for row in result_df.select(spark_partition_id(), "so_far").collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < 3000 / 5


def test_medians_are_exact(table):
    values_by_key = {}
    for row in table.collect():
        values_by_key.setdefault(row.key, []).append(row.value)
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_rows(median(table, ["key"], "value"), expected)
