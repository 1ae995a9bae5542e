from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallymill.sources.scratch import ScratchTables
from tests.support import rows


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_finish_deletes_intermediate_tables(spark):
    scratch = ScratchTables(spark, "test")
    intermediate_df = scratch.keep(spark.range(3))
    result_df = scratch.finish(intermediate_df.selectExpr("id * 2 AS id"))
    assert rows(result_df) == [(0,), (2,), (4,)]
    assert list(get_table_dir(result_df).parent.iterdir()) == [get_table_dir(result_df)]


def test_empty_table_preserves_schema(spark):
    df = ScratchTables(spark, "test").keep(spark.range(0))
    assert (df.dtypes, df.count()) == ([("id", "bigint")], 0)


def test_size_by_small_table_limits_output_file_count(spark):
    scratch = ScratchTables(spark, "test")
    parallelism = spark.sparkContext.defaultParallelism
    scratch.size_by(scratch.keep(spark.range(3)))
    df = scratch.keep(spark.range(1000, numPartitions=3 * parallelism))
    assert (len(df.inputFiles()), df.count()) == (parallelism, 1000)


def test_release_rejects_table_owned_by_another_instance(spark):
    other_df = ScratchTables(spark, "other").keep(spark.range(3))
    with pytest.raises(KeyError):
        ScratchTables(spark, "test").release(other_df)
    assert other_df.count() == 3
