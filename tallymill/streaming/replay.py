"""Replay a stored table through a streaming job, for backfills or restart testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_diff

from tallymill.streaming.job import StreamJob


def split_into_time_batches(
    df: DataFrame, timestamp_col: str, n_batches: int
) -> list[DataFrame]:
    """Split rows into equal time intervals by a non-null timestamp column, oldest first."""
    epoch_seconds = timestamp_diff(
        "SECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp_col
    )
    min_seconds, max_seconds = df.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return [df]
    interval = (max_seconds - min_seconds) // n_batches + 1
    starts = range(min_seconds, max_seconds + 1, interval)
    return [
        df.filter((epoch_seconds >= start) & (epoch_seconds < start + interval))
        for start in starts
    ]


def replay(
    job: StreamJob, df: DataFrame, timestamp_col: str, n_batches: int = 3
) -> DataFrame:
    """Ingest rows in time-ordered batches, restarting the job for each, and return its result."""
    for batch in split_into_time_batches(df, timestamp_col, n_batches):
        job.land(batch)
        job.catch_up()
    return job.result.read()
