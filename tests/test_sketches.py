"""Test that approximate queries stay within their error bounds relative to exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from tallymill.models import sketches
from tallymill.operators.tallies import sum_by_key
from tallymill.plans import measured_points, modelling
from tests.brute_force import count_words, read_rows, words
from tests.support import assert_rows, rows


@pytest.fixture
def counts(data_dir):
    return count_words(line["line_text"] for line in read_rows(data_dir, "text_lines"))


def assert_heavy_hitters(results, exact_counts, total):
    estimates = {row.word: row.n_estimate for row in results}
    assert len(estimates) == len(results) and all(
        row.n_words == total for row in results
    )
    assert {
        word for word, n in exact_counts.items() if n >= total / 1000
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert exact_counts[word] >= total / 2000 >= abs(estimate - exact_counts[word])


def test_vocabulary_sizes(spark, data_dir):
    tokens_by_group = defaultdict(list, {(True, None): []})
    for line in read_rows(data_dir, "text_lines"):
        for word in words(line["line_text"]):
            tokens_by_group[True, None].append(word)
            tokens_by_group[False, line["corpus_id"]].append(word)

    sizes_df = modelling.approx_vocabulary_size(spark, data_dir)
    exact_sizes = [(*key, len(tokens)) for key, tokens in tokens_by_group.items()]
    assert_rows(sizes_df.drop("distinct_estimate"), exact_sizes)
    for row in sizes_df.collect():
        distinct_count = len(set(tokens_by_group[row.is_total, row.corpus_id]))
        assert abs(row.distinct_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_frequent_words(spark, data_dir, counts, many_partitions):
    results = modelling.approx_frequent_words(spark, data_dir).collect()
    assert_heavy_hitters(results, counts, counts.total())


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    """Find words at the frequency threshold, evenly spread or skewed, among mostly unique words."""
    word_expr = expr(
        """CASE WHEN id % 1000 = 0 THEN 'spread' WHEN id % 4000 = 1 THEN 'too rare'
                          WHEN id < 1003 THEN 'clumped' ELSE string(id) END"""
    )
    tokens_df = spark.range(0, 1_000_000, numPartitions=16).select(
        word_expr.alias("word")
    )
    exact_counts = Counter({"spread": 1000, "clumped": 1000, "too rare": 250})
    assert_heavy_hitters(
        sketches.find_frequent_words(tokens_df).collect(), exact_counts, 1_000_000
    )


def test_word_lookup(spark, data_dir, counts):
    total = counts.total()
    lookup_words = {entry["word"] for entry in read_rows(data_dir, "stop_words")} - {
        None
    }
    results = modelling.approx_word_lookup(spark, data_dir).collect()
    assert sorted(row.word for row in results) == sorted(lookup_words)
    assert all(
        counts[row.word] <= row.n_estimate <= row.n_words == total for row in results
    )
    within_bound = [
        row for row in results if row.n_estimate - counts[row.word] <= total / 10_000
    ]
    assert len(within_bound) >= 0.95 * len(results)


def test_count_min_sketches_merge_by_summing(spark):
    tokens_df = spark.range(2000).select(
        (col("id") % 300).cast("string").alias("word"), "id"
    )
    count_min = sketches.CountMin(width=50, depth=2)
    first, second = (
        count_min.build(tokens_df.filter(cond)) for cond in ("id < 700", "id >= 700")
    )
    partial_sketches_df = first.union(second)
    assert_rows(
        sum_by_key(partial_sketches_df, ["row", "slot"]),
        rows(count_min.build(tokens_df)),
    )


def test_radius_quantiles(spark, data_dir):
    series = defaultdict(list)
    for point in read_rows(data_dir, "sample_points"):
        if all(point[axis] is not None and math.isfinite(point[axis]) for axis in "xy"):
            dx, dy = point["x"] - 0.5, point["y"] - 0.5
            series[point["series_id"]].append(dx * dx + dy * dy)

    quantiles_df = measured_points.approx_radius_quantiles(spark, data_dir)
    expected = [
        (key, pct, len(values))
        for key, values in series.items()
        for pct in (50, 90, 99)
    ]
    assert_rows(quantiles_df.drop("dist2"), expected)
    for row in quantiles_df.collect():
        values = series[row.series_id]
        assert row.dist2 in values
        assert 100 * sum(value <= row.dist2 for value in values) >= (row.pct - 1) * len(
            values
        )
        assert 100 * sum(value < row.dist2 for value in values) <= (row.pct + 1) * len(
            values
        )
