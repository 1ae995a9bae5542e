"""Incremental estimates over streams of index ranges, task reports and sample points."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallymill.functions.arithmetic import PI_SCALE, ratio
from tallymill.functions.geometry import in_circle
from tallymill.functions.validity import range_rejection_reason
from tallymill.operators.joins import union_by_name, with_keys_of
from tallymill.operators.ranges import tally_ranges, filter_valid_ranges
from tallymill.operators.reports import TASK_KEYS, latest_attempts, pair_side_counts
from tallymill.operators.screening import filter_rejected_rows
from tallymill.operators.tallies import TALLY_COLUMNS, predicate_tally, sum_by_key
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming.job import StreamJob
from tallymill.streaming.redelivery import deduplicate_stream

TALLY_SCHEMA = "n_inside bigint, n_outside bigint"


class RunEstimates(StreamJob):
    """Maintain ``run_id, n_ranges, n_inside, n_outside, estimate`` from a stream of index ranges.

    Ranges are deduplicated within each run before their points are generated.
    Invalid ranges go to ``quarantine``.
    """

    input_table = "index_ranges"

    @property
    def result(self) -> MergeTable:
        merge = partial(_aggregate_tallies, key="run_id", counter="n_ranges")
        schema = f"run_id bigint, n_ranges bigint, {TALLY_SCHEMA}, estimate double"
        return self.table("estimates", schema, merge)

    @property
    def quarantine(self) -> MergeTable:
        return self.table("rejected", f"{SCHEMAS[self.input_table]}, reason string")

    def transform(self, stream: DataFrame) -> DataFrame:
        # Add the id of invalid ranges to the deduplication key so that each one is quarantined.
        invalid_id = when(range_rejection_reason().isNotNull(), col("range_id"))
        keyed_df = stream.withColumn("invalid_id", invalid_id)
        deduplicated_df = deduplicate_stream(
            keyed_df, ["run_id", "start_offset", "range_size", "invalid_id"]
        )
        return deduplicated_df.drop("invalid_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.quarantine.apply(
                batch_id, filter_rejected_rows(batch, range_rejection_reason())
            )
            valid_ranges = filter_valid_ranges(batch)
            range_counts = valid_ranges.select("run_id", lit(1).alias("n_ranges"))
            self.result.apply(
                batch_id,
                union_by_name(range_counts, tally_ranges(valid_ranges, ["run_id"])),
            )
        finally:
            batch.unpersist()


class JobEstimates(StreamJob):
    """Maintain ``job_id, n_tasks, n_inside, n_outside, estimate`` from a stream of task reports.

    The state store pairs each attempt's inside and outside counts, however far apart they arrive.
    ``tasks`` stores the latest complete attempt per task. Each batch looks up only the tasks it
    contains and applies their deltas to the job totals.
    """

    input_table = "task_tallies"

    @property
    def result(self) -> MergeTable:
        schema = f"job_id bigint, n_tasks bigint, {TALLY_SCHEMA}, estimate double"
        return self.table(
            "estimates",
            schema,
            partial(_aggregate_tallies, key="job_id", counter="n_tasks"),
        )

    @property
    def tasks(self) -> MergeTable:
        schema = f"job_id bigint, task_id bigint, attempt int, {TALLY_SCHEMA}"
        return self.table("tasks", schema, latest_attempts, sort_by=TASK_KEYS)

    @property
    def written_last(self) -> MergeTable:
        """Deltas are computed against ``tasks``, so it must be updated only after they commit."""
        return self.tasks

    def transform(self, stream: DataFrame) -> DataFrame:
        return pair_side_counts(stream, [*TASK_KEYS, "attempt"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            previous_tasks = self.tasks.read(
                only=partial(with_keys_of, batch=batch, keys=TASK_KEYS)
            )
            updated_tasks = latest_attempts(
                previous_tasks.unionByName(batch.select(previous_tasks.columns))
            )
            self.result.apply(
                batch_id,
                self._signed(updated_tasks, 1).union(self._signed(previous_tasks, -1)),
            )
            self.tasks.apply(batch_id, batch)
        finally:
            batch.unpersist()

    @staticmethod
    def _signed(tasks: DataFrame, sign: int) -> DataFrame:
        signed_counts = (
            (sign * col(col_name)).alias(col_name) for col_name in TALLY_COLUMNS
        )
        return tasks.select("job_id", lit(sign).alias("n_tasks"), *signed_counts)


class SlidingInsideShare(StreamJob):
    """Maintain ``window_start, n_inside, n_outside, share`` per sliding window of ``observed_at``.

    Points are deduplicated by id. Late-arriving points update the windows already stored.
    """

    input_table = "sample_points"
    window_length = "6 hours"
    window_slide = "2 hours"

    @property
    def result(self) -> MergeTable:
        schema = f"window_start timestamp_ntz, {TALLY_SCHEMA}, share double"
        return self.table("windows", schema, self._add_up)

    def transform(self, stream: DataFrame) -> DataFrame:
        points = stream.select(
            "point_id", "observed_at", in_circle().alias("is_inside")
        )
        return deduplicate_stream(points.dropna(), ["point_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        window = F.window("observed_at", self.window_length, self.window_slide)
        windowed_df = batch.select("is_inside", window["start"].alias("window_start"))
        self.result.apply(
            batch_id, predicate_tally(windowed_df, col("is_inside"), ["window_start"])
        )

    @staticmethod
    def _add_up(tallies: DataFrame) -> DataFrame:
        return sum_by_key(tallies, ["window_start"], TALLY_COLUMNS).withColumn(
            "share", ratio()
        )


def _aggregate_tallies(tallies: DataFrame, key: str, counter: str) -> DataFrame:
    totals = sum_by_key(tallies, [key], [counter, *TALLY_COLUMNS])
    return totals.withColumn("estimate", ratio(scale=PI_SCALE))
