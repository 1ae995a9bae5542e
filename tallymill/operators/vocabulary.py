"""Vocabulary statistics: ranks, frequency distribution, spelling variants and changes over time.

``counts`` is always the output of ``word_count``: ``word, n`` plus any grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode_outer,
    isnotnull,
    lag,
    length,
    lit,
    struct,
    unix_date,
    when,
)

from tallymill.functions.text import normalize_word, words
from tallymill.operators.joins import union_by_name
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.scans import group_sum, running_sum, scan
from tallymill.operators.tallies import sum_by_key


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Rank words by frequency and compute the cumulative share of tokens at each rank.

    Returns ``word, n, place, covered``.
    """
    ranked = scan(
        counts.withColumn("_rarity", -col("n")),
        by=[],
        order=["_rarity", "word"],
        place=running_sum(lit(1)),
        so_far=running_sum("n"),
        total=group_sum("n"),
    )
    return ranked.select(
        "word", "n", "place", (col("so_far") / col("total")).alias("covered")
    )


def frequency_levels(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the words that occur exactly ``n`` times, returning ``by, n, n_distinct``.

    A text of N words has fewer than sqrt(2N) levels, so a window over them is safe at any scale.
    """
    return counts.groupBy(*by, "n").agg(count("*").alias("n_distinct"))


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Return each frequency level and its share of all tokens as ``n, n_distinct, share``."""
    levels = frequency_levels(counts)
    occurrences = col("n") * col("n_distinct")
    return levels.withColumn(
        "share", occurrences / levels.agg(F.sum(occurrences)).scalar()
    )


def normalize_word_counts(counts: DataFrame) -> DataFrame:
    """Merge word counts, ignoring case and leading or trailing punctuation.

    Normalization runs after counting, once per distinct spelling rather than once per occurrence.

    Returns ``word, n, n_spellings, top_spelling``.
    """
    spellings = counts.select(
        normalize_word("word").alias("word"), col("word").alias("spelling"), "n"
    )
    normalized_counts = spellings.groupBy("word").agg(
        F.sum("n").alias("n"),
        count("*").alias("n_spellings"),
        F.min(struct(-col("n"), "spelling"))["spelling"].alias("top_spelling"),
    )
    return normalized_counts.filter(col("word") != "")


def corpus_profile(lines: DataFrame, corpora: DataFrame) -> DataFrame:
    """Compute size and vocabulary statistics for every corpus in ``lines`` or ``corpora``."""
    line_counts = lines.groupBy("corpus_id", "file_id").agg(count("*").alias("n_lines"))
    # explode_outer emits one null word per blank line, which avoids a second pass over the text.
    word_counts = (
        lines.select("corpus_id", explode_outer(words("line_text")).alias("word"))
        .groupBy("corpus_id", "word")
        .agg(count("*").alias("n"))
    )
    is_word, n = isnotnull("word"), col("n")
    count_aggregates = {
        "n_files": count("file_id"),
        "n_lines": F.sum("n_lines"),
        "n_blank": F.sum(when(~is_word, n)),
        "n_words": F.sum(when(is_word, n)),
        "n_distinct": count("word"),
        "n_once": count_if(is_word & (n == 1)),
    }
    aggregates = {**count_aggregates, "longest": F.max(length("word"))}
    profiles = (
        union_by_name(line_counts, word_counts)
        .groupBy("corpus_id")
        .agg(*(column.alias(name) for name, column in aggregates.items()))
    )
    corpus_names = corpora.select("corpus_id", "corpus_name")
    return corpus_names.join(profiles, "corpus_id", "full").fillna(
        0, list(count_aggregates)
    )


def count_diff(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare word counts with a baseline and label each word as new, gone, same or changed.

    Either input may contain multiple rows per word.

    Returns ``word, n_fresh, n_baseline, verdict``.
    """
    combined_counts = union_by_name(
        current.select("word", col("n").alias("n_fresh")),
        baseline.select("word", col("n").alias("n_baseline")),
    )
    n_fresh = col("n_fresh")
    n_baseline = col("n_baseline")
    change_type = (
        when(n_baseline == 0, "new")
        .when(n_fresh == 0, "gone")
        .when(n_fresh == n_baseline, "same")
        .otherwise("changed")
    )
    totals = sum_by_key(combined_counts, ["word"], ["n_fresh", "n_baseline"])
    return totals.filter((n_fresh > 0) | (n_baseline > 0)).withColumn(
        "verdict", change_type
    )


def rising_words(daily_counts: DataFrame, day_col: str, k: int) -> DataFrame:
    """Find each day's top ``k`` words by day-over-day growth.

    ``rise`` is ``n / (n_before + 1)`` and must exceed 1. A day is skipped if the previous day has
    no text, since every word would appear to grow. Each word's window has one row per day.

    Returns ``day_col, place, word, n, n_before, rise``.
    """
    word_window = Window.partitionBy("word").orderBy(day_col)
    has_previous_day = lag(day_col).over(word_window) == date_sub(day_col, 1)
    n_before = when(has_previous_day, lag("n").over(word_window)).otherwise(0)
    growth_ratios = (
        daily_counts.withColumn("n_before", n_before)
        .withColumn("rise", col("n") / (col("n_before") + 1))
        .select(day_col, "word", "n", "n_before", "rise")
    )
    # Every day with text has a row in the top k, so the previous-day check can use this small set.
    top_words = top_k_per_group(growth_ratios, [day_col], [desc("rise"), "word"], k)
    previous_day_window = Window.orderBy(unix_date(day_col)).rangeBetween(-1, -1)
    return (
        top_words.withColumn("_comparable", count("*").over(previous_day_window) > 0)
        .filter(col("_comparable") & (col("rise") > 1))
        .select(day_col, "place", "word", "n", "n_before", "rise")
    )


def vocabulary_growth(daily_counts: DataFrame, day_col: str) -> DataFrame:
    """Compute daily and cumulative counts of tokens and new words. Each window has one row per day.

    Returns ``day_col, n_words, n_new, words_so_far, vocabulary_so_far``.
    """
    is_new = col(day_col) == F.min(day_col).over(Window.partitionBy("word"))
    daily_totals = (
        daily_counts.withColumn("_is_new", is_new)
        .groupBy(day_col)
        .agg(F.sum("n").alias("n_words"), count_if("_is_new").alias("n_new"))
    )
    cumulative_window = Window.orderBy(day_col)
    return daily_totals.withColumns(
        {
            "words_so_far": F.sum("n_words").over(cumulative_window),
            "vocabulary_so_far": F.sum("n_new").over(cumulative_window),
        }
    )
