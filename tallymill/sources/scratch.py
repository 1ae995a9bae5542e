"""Intermediate tables that survive executor loss and can be deleted when no longer needed."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import scratch_path
from tallymill.sources.folders import locate, size_in_bytes

BYTES_PER_FILE = 2**22


class ScratchTables:
    """One job's intermediate tables, stored as Parquet in a new subfolder of the scratch folder.

    An instance can delete only the tables that it wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = scratch_path(spark, purpose)
        self._numbers = itertools.count()
        self._paths: dict[DataFrame, str] = {}
        self._max_files = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage."""
        path = f"{self._folder}/{next(self._numbers)}"
        (df.coalesce(self._max_files) if self._max_files else df).write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def size_by(self, table: DataFrame) -> None:
        """Cap the file count of later writes by this table's size, allowing at least one per core.

        Unless Spark coalesces small partitions, each would otherwise be written as a tiny file.
        """
        target_files = size_in_bytes(self._spark, self._paths[table]) // BYTES_PER_FILE
        self._max_files = max(
            self._max_files, target_files, self._spark.sparkContext.defaultParallelism
        )

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep``. They must not be read again."""
        for table in tables:
            filesystem, location = locate(self._spark, self._paths.pop(table))
            filesystem.delete(location, True)

    def release_all_but(self, *retained_tables: DataFrame) -> None:
        self.release(*(self._paths.keys() - set(retained_tables)))

    def finish(self, result: DataFrame) -> DataFrame:
        """Materialize the job's result and delete all intermediate tables."""
        table = self.keep(result)
        self.release_all_but(table)
        return table
