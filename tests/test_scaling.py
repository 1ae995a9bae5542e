"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tallymill.jobs.word_counts import build_word_index
from tallymill.operators import files, joins, words
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.words import stop_word_filter
from tallymill.plans import catalog
from tallymill.sources.tables import read_repartitioned, read_table
from tests.support import assert_rows, final_plan, settings

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
JIT_LIMIT = 8000

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def run(spark, data_root):
    return lambda name: catalog()[name](spark, f"{data_root}/sf0.001")


def count_text_scans(plan):
    return len(re.findall(r"FileScan parquet \[[^\]]*text#", plan))


@pytest.mark.parametrize(
    "name",
    [
        "corpus_profile",
        "daily_rising_words",
        "file_keywords",
        "frequency_spectrum",
        "stop_word_candidates",
        "vocabulary_growth",
        "zipf_fit",
    ],
)
def test_text_is_scanned_once_without_python_udfs_or_cross_joins(spark, run, name):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = final_plan(run(name))
    assert count_text_scans(plan) == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_derive_stop_words_uses_broadcast_join_without_rescanning_text(spark, run):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = final_plan(run("derive_stop_words"))
    assert count_text_scans(plan) == 0
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan


def test_word_index_scans_text_once(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.001", "text_lines")
    assert count_text_scans(final_plan(files.word_file_index(lines))) == 1


@pytest.fixture
def text_for_40_tasks(spark, monkeypatch):
    monkeypatch.setattr(words, "TEXT_BYTES_PER_TASK", 30, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    columns = (
        "id AS line_id",
        "id % 2 AS file_id",
        "id AS byte_offset",
        "'a b' AS line_text",
    )
    return spark.range(0, 400, numPartitions=2).selectExpr(*columns)


def test_word_index_parallelism_scales_with_input_size(
    spark, text_for_40_tasks, tmp_path
):
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    index = build_word_index(text_for_40_tasks, str(tmp_path / "index"))
    assert_rows(
        index, [(word, file, 200, file, 2) for word in "ab" for file in range(2)]
    )
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage) for job in jobs if job for stage in job.stageIds
    ]
    assert 40 in [stage.numTasks for stage in stages if stage]


def test_word_pair_parallelism_scales_with_input_size(text_for_40_tasks):
    pairs = files.word_pair_counts(text_for_40_tasks)
    assert re.search(
        r"hashpartitioning\(line_id#\d+L, 40\), REPARTITION_BY_NUM", final_plan(pairs)
    )
    assert_rows(pairs, [("a", "b", 400), ("b", "a", 398)])


def test_word_count_uses_column_pruning_partial_aggregation_and_one_shuffle(run):
    plan = final_plan(run("word_count"))
    assert "ReadSchema: struct<text:string>" in plan
    assert "partial_count" in plan and plan.count("Exchange") == 1


def test_most_frequent_word_avoids_full_sort(run):
    plan = final_plan(run("most_frequent_word"))
    assert "TakeOrderedAndProject" in plan and "Sort" not in plan


@pytest.mark.parametrize(
    "name", ["convergence_rate_fit", "run_discrepancy", "layer_area_estimate"]
)
def test_point_query_codegen_stays_below_jit_limit(run, capsys, name):
    result = run(name)
    assert not re.search("Cartesian|NestedLoop", final_plan(result))
    result.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.parametrize(
    ("k", "sign"), [(3, "row_number(), 3, Partial"), (1200, "xxhash64")]
)
def test_top_k_applies_partial_limit_before_final_shuffle(spark, k, sign):
    df = spark.range(5000).select((col("id") % 2).alias("key"), "id")
    top_df = top_k_per_group(df, ["key"], ["id"], k)
    assert sign in final_plan(top_df)
    assert_rows(top_df, [(i % 2, i, i // 2 + 1) for i in range(2 * k)])


def test_join_to_group_totals_splits_skewed_partition(spark):
    key = when(col("id") % 3 > 0, col("id"))
    df = spark.range(0, 60_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id")
    )
    with settings(spark, NO_AUTOMATIC_BROADCAST | LOW_SKEW_THRESHOLDS):
        joined = joins.null_safe_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in final_plan(joined)
    assert joined.where(col("count") == 20_000).count() == 20_000


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2000, True), (500, False)])
def test_stop_words_are_broadcast_only_if_small(
    spark, frame, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    tokens = frame([("a",), ("b",), ("b",)], "word string")
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        filtered = stop_word_filter(
            tokens, frame([("a",), ("x" * 1000,), (None,)], "word string")
        )
        assert ("Broadcast" in final_plan(filtered)) == is_broadcast
    assert_rows(filtered, [("b",), ("b",)])


def test_single_row_group_table_is_repartitioned_across_cores(spark, data_root):
    documents = read_repartitioned(spark, f"{data_root}/sf0.1", "documents")
    cores = spark.sparkContext.defaultParallelism
    assert (
        documents.select(spark_partition_id()).distinct().count() > min(cores, 32) / 2
    )
