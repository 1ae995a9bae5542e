"""Tokenize text, remove stop words and count words."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    octet_length,
    posexplode,
    struct,
)

from tallymill.functions.text import parse_stop_words_arg, words
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.ordering import top_k_per_group
from tallymill.session import task_count

# A task that aggregates by word and file needs roughly 20 times its input text size in memory.
TEXT_BYTES_PER_TASK = 2**23

StopWords = str | Iterable[str] | DataFrame
"""A config string like ``"a, an,the"``, an iterable of words, or a table with a ``word`` column."""


def frequency_order() -> list[Column]:
    """Return the sort order for all rankings: count descending, then word ascending."""
    return [desc("n"), asc("word")]


def deduplicate_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``line_id`` and the given columns, dropping duplicate rows.

    Rows with the same ``line_id`` must be exact duplicates.
    """
    return lines.select("line_id", *columns).distinct()


def text_task_count(lines: DataFrame) -> int:
    """Choose a task count based on the total text size. This requires a pass over the data."""
    n_bytes = lines.agg(F.sum(octet_length("line_text"))).first()[0] or 0
    return max(math.ceil(n_bytes / TEXT_BYTES_PER_TASK), task_count(lines.sparkSession))


def deduplicate_and_repartition_lines(
    lines: DataFrame, *columns: str, tasks: int
) -> DataFrame:
    """Return the distinct lines with ``line_text``, spread evenly over ``tasks`` partitions.

    Spark would size partitions by the compressed text, which is far smaller than its word counts.
    """
    return deduplicate_lines(lines.repartition(tasks, "line_id"), *columns, "line_text")


def tokenize(
    df: DataFrame, text: str = "line_text", position: str | None = None
) -> DataFrame:
    """Replace the text column with ``word``, producing one row per token.

    If ``position`` is given, a column of that name holds the token's 1-based position in its text.
    """
    other_columns = [name for name in df.columns if name != text]
    if position is None:
        return df.select(*other_columns, explode(words(text)).alias("word"))
    tokens = df.select(*other_columns, posexplode(words(text)).alias(position, "word"))
    return tokens.withColumn(position, col(position) + 1)


def apply_stop_word_join_hint(stop_words: StopWords) -> StopWords:
    """Apply a size-based join hint to a stop-word DataFrame. Return other inputs unchanged."""
    if isinstance(stop_words, DataFrame):
        return broadcast_if_small(stop_words.select("word"))
    return stop_words


def stop_word_filter(
    df: DataFrame, stop_words: StopWords, measured: bool = False
) -> DataFrame:
    """Drop the rows whose ``word`` exactly matches a stop word. Nulls never match.

    Set ``measured`` if ``stop_words`` came from ``apply_stop_word_join_hint``, to skip the extra
    pass that checks its size.
    """
    if isinstance(stop_words, DataFrame):
        stop_word_lookup = (
            stop_words if measured else apply_stop_word_join_hint(stop_words)
        )
        return df.join(stop_word_lookup, "word", "left_anti").select(df.columns)
    stop_list = (
        parse_stop_words_arg(stop_words)
        if isinstance(stop_words, str)
        else list(stop_words)
    )
    return df.filter(~col("word").isin(stop_list).eqNullSafe(True)) if stop_list else df


def word_count(
    df: DataFrame,
    text: str = "line_text",
    by: Sequence[str] = (),
    stop_words: StopWords = (),
) -> DataFrame:
    """Count the occurrences of each word, returning ``by, word, n``.

    Partial aggregation before the shuffle prevents very common words from becoming hot keys.
    """
    tokens = stop_word_filter(tokenize(df.select(*by, text), text), stop_words)
    return tokens.groupBy(*by, "word").agg(count("*").alias("n"))


def most_frequent_word(counts: DataFrame) -> DataFrame:
    """Return the ``word, n`` row with the highest count, or no rows if ``counts`` is empty."""
    return counts.select("word", "n").orderBy(frequency_order()).limit(1)


def most_frequent_word_by(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find each group's most frequent word and the number of words tied at that count.

    Returns ``by, word, n, n_tied``.
    """
    levels = counts.groupBy(*by, "n").agg(
        F.min("word").alias("word"), count("*").alias("n_tied")
    )
    top_per_group = levels.groupBy(*by).agg(
        F.max(struct("n", "word", "n_tied")).alias("top")
    )
    return top_per_group.select(*by, "top.word", "top.n", "top.n_tied")


def top_words(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent words in each group as ``by, place, word, n``."""
    return top_k_per_group(counts, by, frequency_order(), k).select(
        *by, "place", "word", "n"
    )
