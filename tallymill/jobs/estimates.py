"""Jobs that estimate pi from index ranges or task-reported tallies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallymill.functions.arithmetic import PI_SCALE, ratio
from tallymill.functions.validity import range_rejection_reason, report_rejection_reason
from tallymill.operators.joins import union_by_name
from tallymill.operators.ranges import tally_ranges, filter_valid_ranges
from tallymill.operators.reports import job_estimates
from tallymill.operators.screening import filter_rejected_rows
from tallymill.operators.tallies import TALLY_COLUMNS, sum_by_key
from tallymill.sources.folders import latest_version, new_version
from tallymill.sources.sequencefile import sequencefile_scan, sequencefile_sink
from tallymill.sources.tables import require_columns

RANGE_SCHEMA = "start_offset bigint, range_size bigint"
REPORT_SCHEMA = (
    "job_id bigint, task_id bigint, is_inside boolean, attempt int, n bigint"
)


def estimate_from_ranges(ranges: DataFrame, work_path: str) -> DataFrame:
    """Return one row of ``n_ranges, n_rejected, n_inside, n_outside, estimate`` for all ranges.

    Each run writes a new version of the work directory, isolating it from earlier runs. A version
    contains the valid ``ranges`` as SequenceFiles of 64-bit pairs, the ``rejected`` ranges with
    their rejection reasons, and the ``report``.
    """
    require_columns(ranges, RANGE_SCHEMA)
    spark = ranges.sparkSession
    with new_version(spark, work_path) as staging_path:
        filter_rejected_rows(ranges, range_rejection_reason()).write.parquet(
            f"{staging_path}/rejected"
        )
        sequencefile_sink(
            filter_valid_ranges(ranges),
            f"{staging_path}/ranges",
            "start_offset",
            "range_size",
        )

        point_counts = tally_ranges(
            sequencefile_scan(spark, f"{staging_path}/ranges", RANGE_SCHEMA)
        )
        n_rejected = count(range_rejection_reason())
        range_counts = ranges.agg(
            (count("*") - n_rejected).alias("n_ranges"), n_rejected.alias("n_rejected")
        )
        totals = sum_by_key(
            union_by_name(range_counts, point_counts),
            [],
            [*range_counts.columns, *TALLY_COLUMNS],
        )
        report = totals.withColumn("estimate", ratio(scale=PI_SCALE))
        report.write.parquet(f"{staging_path}/report")
    return spark.read.schema(report.schema).parquet(
        f"{latest_version(spark, work_path)}/report"
    )


def estimate_from_reports(reports: DataFrame, output_path: str) -> DataFrame:
    """Write and return ``job_id, n_inside, n_outside, n_rejected, estimate`` for every job.

    Each run publishes ``estimates`` and ``rejected`` as a new version of the output.
    """
    require_columns(reports, REPORT_SCHEMA)
    spark = reports.sparkSession
    estimates = job_estimates(reports)
    with new_version(spark, output_path) as staging_path:
        filter_rejected_rows(reports, report_rejection_reason()).write.parquet(
            f"{staging_path}/rejected"
        )
        estimates.write.parquet(f"{staging_path}/estimates")
    reader = spark.read.schema(estimates.schema)
    return reader.parquet(f"{latest_version(spark, output_path)}/estimates")
