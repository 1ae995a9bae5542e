"""Apply, audit and extend stop-word lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    row_number,
    when,
)

from tallymill.functions.arithmetic import ratio
from tallymill.functions.text import parse_stop_words_column, words
from tallymill.operators.files import count_files_with_words, word_document_frequencies
from tallymill.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from tallymill.operators.vocabulary import frequency_levels
from tallymill.operators.words import (
    StopWords,
    frequency_order,
    stop_word_filter,
    tokenize,
)
from tallymill.session import materialize

CORPUS_WORD_KEYS = ["corpus_id", "word"]


def configured_stop_words(corpora: DataFrame) -> DataFrame:
    """Return the distinct entries of each corpus's ``stop_config`` as ``corpus_id, word``."""
    return corpora.select(
        "corpus_id", explode(parse_stop_words_column("stop_config")).alias("word")
    )


def corpus_stop_word_filter(df: DataFrame, corpora: DataFrame) -> DataFrame:
    """Drop the rows whose ``word`` is a configured stop word for their corpus."""
    return df.join(
        broadcast_if_small(configured_stop_words(corpora)),
        CORPUS_WORD_KEYS,
        "left_anti",
    )


def stop_config_audit(lines: DataFrame, corpora: DataFrame) -> DataFrame:
    """Count the occurrences that each configured stop word removes, including zero counts.

    Returns ``corpus_id, word, n, n_files``.
    """
    stop_words = configured_stop_words(corpora)
    tokens = tokenize(lines.select("corpus_id", "file_id", "line_text"))
    removed_tokens = tokens.join(
        broadcast_if_small(stop_words), CORPUS_WORD_KEYS, "left_semi"
    )
    return (
        union_by_name(removed_tokens, stop_words)
        .groupBy(CORPUS_WORD_KEYS)
        .agg(count("file_id").alias("n"), count_distinct("file_id").alias("n_files"))
    )


def stop_word_share(
    lines: DataFrame, stop_words: DataFrame, by: list[str]
) -> DataFrame:
    """Compute the fraction of each group's tokens that are stop words.

    Returns ``by, n_stopped, n_kept, share``.
    """
    stop_word_lookup = (
        stop_words.select("word").dropna().distinct().withColumn("_listed", lit(True))
    )
    tokens = lines.select(*by, explode_outer(words("line_text")).alias("word"))
    n_stopped = count("_listed")
    return (
        null_safe_join(tokens, broadcast_if_small(stop_word_lookup), ["word"], "left")
        .groupBy(by)
        .agg(n_stopped.alias("n_stopped"), (count("word") - n_stopped).alias("n_kept"))
        .withColumn("share", ratio("n_stopped", "n_kept"))
    )


def stop_word_candidates(
    file_counts: DataFrame, stop_words: StopWords, min_file_share: float = 0.25
) -> DataFrame:
    """Find words that occur in at least ``min_file_share`` of files and are not yet stop words.

    Returns ``word, n, n_files, file_share``.
    """
    file_share = col("n_files") / count_files_with_words(file_counts).scalar()
    doc_frequencies = word_document_frequencies(file_counts).withColumn(
        "file_share", file_share
    )
    return stop_word_filter(
        doc_frequencies.filter(col("file_share") >= min_file_share), stop_words
    )


def derive_stop_words(
    counts: DataFrame, by: list[str], max_percent: int = 1
) -> DataFrame:
    """Derive each group's stop words by removing its most frequent words in order.

    Removal continues while the top word exceeds ``max_percent`` of the remaining tokens. No loop is
    needed: words with equal counts are removed or retained together, so the cutoff can be computed
    from the frequency levels. Each removal shrinks the text by more than one percent, so at most a
    few thousand words are removed per group, and only those are ranked.

    Returns ``by, round_no, word, n, n_remaining``.
    """
    counts = materialize(counts)
    cumulative_window = Window.partitionBy(by).orderBy("n")
    levels = frequency_levels(counts, by).withColumn(
        "_remaining", F.sum(col("n") * col("n_distinct")).over(cumulative_window)
    )
    is_retained = col("n") * 100 <= col("_remaining") * max_percent
    cutoffs = levels.groupBy(by).agg(
        F.max(when(is_retained, col("n")).otherwise(0)).alias("_top_kept"),
        F.max("_remaining").alias("_total"),
    )
    counts_with_cutoffs = null_safe_join(
        counts, broadcast_if_small(materialize(cutoffs)), by
    )
    stop_words = counts_with_cutoffs.filter(col("n") > col("_top_kept"))
    rank_window = Window.partitionBy(by).orderBy(frequency_order())
    return stop_words.select(
        *by,
        row_number().over(rank_window).alias("round_no"),
        "word",
        "n",
        (col("_total") - F.sum("n").over(rank_window) + col("n")).alias("n_remaining"),
    )
