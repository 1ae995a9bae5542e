"""Streaming jobs for word totals, hourly top words and first word occurrences."""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour, lit, struct, to_date, when

from tallymill.operators.joins import with_keys_of
from tallymill.operators.screening import filter_valid_rows, filter_rejected_rows
from tallymill.operators.tallies import sum_by_key
from tallymill.operators.words import (
    StopWords,
    apply_stop_word_join_hint,
    stop_word_filter,
    tokenize,
)
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.text import (
    CODEC_SUFFIXES,
    TEXT_OPTIONS,
    decode_lines,
    reject_unsupported_suffixes,
    unpack_files,
)
from tallymill.streaming.job import StreamJob
from tallymill.streaming.redelivery import deduplicate_stream

HOUR_KEYS = ["written_on", "written_hour"]


class WordStream(StreamJob):
    """Base class for jobs that process a stream of text lines with static stop words."""

    input_table = "text_lines"

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        stop_words: StopWords = (),
        **options,
    ):
        super().__init__(spark, input_path, output_path, **options)
        self.stop_words = stop_words

    def occurrences(self, lines: DataFrame, *columns: Column | str) -> DataFrame:
        """Return one ``columns, word, n`` row per token, with ``n = 1``, excluding stop words."""
        tokens = tokenize(lines.select(*columns, "line_text"))
        filtered_tokens = stop_word_filter(
            tokens, self._measured_stop_words, measured=True
        )
        return filtered_tokens.withColumn("n", lit(1))

    @cached_property
    def _measured_stop_words(self) -> StopWords:
        """The stop words are static, so their join hint is chosen once and reused across batches."""
        return apply_stop_word_join_hint(self.stop_words)


class FolderWordTotals(WordStream):
    """Maintain ``word, n`` from raw text files, counting each once regardless of age or content.

    An in-progress Hadoop upload is counted after its final rename. An extension that implies a
    codec other than gzip fails the job, unless the file was written by ``land``.
    """

    @property
    def result(self) -> MergeTable:
        return self.table(
            "totals", "word string, n bigint", partial(sum_by_key, keys=["word"])
        )

    def read_input(self) -> DataFrame:
        return decode_lines(self.reader().options(**TEXT_OPTIONS).text(self.input_path))

    def land(self, df: DataFrame) -> None:
        unpack_files(df, self.input_path)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        reject_unsupported_suffixes(self.spark, self.input_path, CODEC_SUFFIXES)
        self.result.apply(batch_id, self.occurrences(batch))


class CorpusWordTotals(WordStream):
    """Maintain ``corpus_id, word, n``, deduplicating redelivered lines by id.

    The state store holds only line ids; the totals are stored in the result table.
    """

    @property
    def result(self) -> MergeTable:
        merge = partial(sum_by_key, keys=["corpus_id", "word"])
        return self.table("totals", "corpus_id bigint, word string, n bigint", merge)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("line_id", "corpus_id", "line_text"), ["line_id"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.result.apply(batch_id, self.occurrences(batch, "corpus_id"))


class HourlyTopWords(WordStream):
    """Maintain the top word per event-time hour as ``written_on, written_hour, word, n, n_words``.

    Lines with a null ``written_at``, or shipped more than a day after it, are quarantined in
    ``set_aside``. This check depends only on the row itself. A watermark would depend on batch
    boundaries, and a single producer whose clock runs ahead would cause it to drop valid lines.
    """

    max_delay = "24 hours"

    @property
    def result(self) -> MergeTable:
        schema = (
            "written_on date, written_hour int, word string, n bigint, n_words bigint"
        )
        return self.table("top_words", schema, self._fullest_result)

    @property
    def counts(self) -> MergeTable:
        schema = "written_on date, written_hour int, word string, n bigint"
        return self.table(
            "counts",
            schema,
            partial(sum_by_key, keys=[*HOUR_KEYS, "word"]),
            sort_by=HOUR_KEYS,
        )

    @property
    def set_aside(self) -> MergeTable:
        return self.table("set_aside", f"{SCHEMAS[self.input_table]}, reason string")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self._store_cached(batch, batch_id)
        finally:
            batch.unpersist()

    def _store_cached(self, batch: DataFrame, batch_id: int) -> None:
        deadline = col("written_at") + expr(f"INTERVAL {self.max_delay}")
        is_late = col("shipped_at") > deadline
        rejection_reason = when(deadline.isNull(), "undated").when(is_late, "too late")
        self.set_aside.apply(batch_id, filter_rejected_rows(batch, rejection_reason))

        valid_lines = filter_valid_rows(batch, rejection_reason).withColumns(
            {"written_on": to_date("written_at"), "written_hour": hour("written_at")}
        )
        self.counts.apply(batch_id, self.occurrences(valid_lines, *HOUR_KEYS))

        affected_counts = self.counts.read(
            only=partial(with_keys_of, batch=valid_lines, keys=HOUR_KEYS)
        )
        top_words = affected_counts.groupBy(HOUR_KEYS).agg(
            F.min(struct(-col("n"), "word"))["word"].alias("word"),
            F.max("n").alias("n"),
            F.sum("n").alias("n_words"),
        )
        self.result.apply(batch_id, top_words)

    @staticmethod
    def _fullest_result(results: DataFrame) -> DataFrame:
        """Return the latest result per hour: counts only grow, so it has the highest ``n_words``."""
        latest_df = results.groupBy(HOUR_KEYS).agg(
            F.max(struct("n_words", "word", "n")).alias("top")
        )
        return latest_df.select(*HOUR_KEYS, "top.word", "top.n", "top.n_words")


class FirstSightings(WordStream):
    """Maintain each word's earliest shipped occurrence as ``word, shipped_at, line_id, file_id``.

    A late-arriving line with an earlier ``shipped_at`` replaces the stored occurrence.
    """

    @property
    def result(self) -> MergeTable:
        schema = "word string, shipped_at timestamp_ntz, line_id bigint, file_id bigint"
        return self.table("sightings", schema, self._earliest)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        occurrences = self.occurrences(batch, "shipped_at", "line_id", "file_id")
        self.result.apply(batch_id, occurrences.drop("n"))

    @staticmethod
    def _earliest(occurrences: DataFrame) -> DataFrame:
        first_occurrence = F.min(struct("shipped_at", "line_id", "file_id")).alias(
            "first"
        )
        return (
            occurrences.groupBy("word").agg(first_occurrence).select("word", "first.*")
        )
