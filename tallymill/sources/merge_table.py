"""A Parquet table into which batches of changes are merged exactly once."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.sources import folders

BATCH_PREFIX = "batch-"


@dataclass(frozen=True)
class MergeTable:
    """Merge-on-read upserts on plain Parquet, for one writer and any number of readers.

    ``merge`` reduces rows with the same key to one row of the same schema. It must be commutative
    and associative, such as a sum or a maximum. Without it, the table is append-only. ::

        version-000007/base/        the merged rows of the batches listed in _batches
        version-000007/_batches
        version-000007/batch-42/    the changes of a pending batch, merged on read

    Each batch is committed by a single rename that publishes its rows and records its id, so
    readers never see a partial batch and replays are idempotent. The table is compacted into a new
    version only when the pending batches exceed the base in size or their count reaches
    ``max_pending``, which avoids rewriting a large table for every small batch.

    Superseded versions are retained for active readers. With ``keep_versions``, this instance
    deletes all but that many of the versions it has written. Versions written by earlier runs are
    left to the owner's retention policy.

    ``sort_by`` orders the rows within each file, which lets filters on it skip row groups.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    sort_by: Sequence[str] = ()
    max_pending: int = 30
    keep_versions: int | None = None
    _own_versions: list[str] = field(
        default_factory=list, init=False, compare=False, repr=False
    )

    def __post_init__(self):
        if self.keep_versions is not None and self.keep_versions < 1:
            raise ValueError("the newest version must be kept")

    def read(self, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Return a snapshot of the table. Later batches do not change the result.

        ``only`` filters rows by key before the merge, so excluded rows are never shuffled.
        """
        version_path = folders.latest_version(self.spark, self.path)
        if version_path is None:
            return self.spark.createDataFrame([], self.schema).limit(0)
        pending_ids = self._pending(version_path)
        df = self._stored_rows(version_path, pending_ids)
        df = only(df) if only else df
        return self._merged(df) if pending_ids else df

    def applied_batches(self) -> set[str]:
        version_path = folders.latest_version(self.spark, self.path)
        if version_path is None:
            return set()
        compacted_ids = folders.read_metadata_file(
            self.spark, f"{version_path}/_batches"
        ).split()
        return {*compacted_ids, *self._pending(version_path)}

    def apply(self, batch_id: object, changes_df: DataFrame) -> bool:
        """Merge a batch and return whether it was new. An already applied batch is not evaluated.

        ``changes_df`` may omit the columns that ``merge`` derives from the others.
        """
        batch_id_str = str(batch_id)
        if not re.fullmatch(r"[\w.-]+", batch_id_str):
            raise ValueError(
                f"a batch id may hold letters, digits, '_', '.' and '-': {batch_id_str!r}"
            )
        applied_ids = self.applied_batches()
        if batch_id_str in applied_ids:
            return False

        changes_df = changes_df.to(StructType.fromDDL(self.schema))
        version_path = folders.latest_version(self.spark, self.path)
        if version_path is not None:
            pending_ids = self._pending(version_path)
            if not self._is_due_for_rewrite(version_path, pending_ids):
                with folders.publishing(
                    self.spark, f"{version_path}/{BATCH_PREFIX}{batch_id_str}"
                ) as staging_path:
                    self._write(changes_df, staging_path)
                return True
            changes_df = changes_df.unionByName(
                self._stored_rows(version_path, pending_ids)
            )

        with folders.new_version(self.spark, self.path) as staging_path:
            self._write(changes_df, f"{staging_path}/base")
            manifest = "\n".join(sorted({*applied_ids, batch_id_str}))
            folders.write_metadata_file(
                self.spark, f"{staging_path}/_batches", manifest
            )
        self._own_versions.append(folders.latest_version(self.spark, self.path))
        while self.keep_versions and len(self._own_versions) > self.keep_versions:
            fs, expired_path = folders.locate(self.spark, self._own_versions.pop(0))
            fs.delete(expired_path, True)
        return True

    def _pending(self, version_path: str) -> list[str]:
        return folders.list_suffixes(self.spark, version_path, BATCH_PREFIX)

    def _is_due_for_rewrite(self, version_path: str, pending_ids: list[str]) -> bool:
        if len(pending_ids) >= self.max_pending:
            return True
        base_size = folders.size_in_bytes(self.spark, f"{version_path}/base")
        return folders.size_in_bytes(self.spark, version_path) > 2 * base_size

    def _stored_rows(self, version_path: str, pending_ids: list[str]) -> DataFrame:
        pending_paths = [
            f"{version_path}/{BATCH_PREFIX}{batch_id}" for batch_id in pending_ids
        ]
        return self.spark.read.schema(self.schema).parquet(
            f"{version_path}/base", *pending_paths
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df) if self.merge else df

    def _write(self, df: DataFrame, path: str) -> None:
        df = self._merged(df)
        (df.sortWithinPartitions(*self.sort_by) if self.sort_by else df).write.parquet(
            path
        )
