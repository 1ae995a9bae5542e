"""Per-file text analysis: bigram counts, an inverted index and TF-IDF keywords."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    octet_length,
    size,
    when,
)

from tallymill.functions.text import first_word, has_word, last_word, words
from tallymill.operators.joins import broadcast_if_small, null_safe_join
from tallymill.operators.ordering import top_k_per_group
from tallymill.operators.scans import preceding_non_null, scan
from tallymill.operators.words import (
    deduplicate_lines,
    deduplicate_and_repartition_lines,
    text_task_count,
    tokenize,
    word_count,
)
from tallymill.session import materialize, task_count

SCORE_DECIMALS = 9
HOT_WORDS_PER_TASK = 4

# Small files have few repeated words, so their text is cheaper to shuffle than their word counts.
SMALL_FILE_BYTES = 2**18
# Tasks with whole files hold both the partial and final aggregation state, so they get less input.
SMALL_FILE_BYTES_PER_TASK = 2**21
# Below this fraction of the total bytes, small files do not justify a separate scan.
MIN_SMALL_SHARE = 0.1

# Broadcast budget for the weights of common words, and the per-row size excluding the word itself.
COMMON_WORDS_BYTES = 2**23
WEIGHT_BYTES = 24


def word_pair_counts(lines: DataFrame) -> DataFrame:
    """Count bigrams as ``first_word, second_word, n``, including those spanning lines of a file.

    Bigrams within a line are extracted locally. Only the first and last word of each line are
    sorted into file order, so no task holds a whole file. Duplicate lines are counted once.
    """
    deduped_lines = deduplicate_and_repartition_lines(
        lines, tasks=text_task_count(lines)
    )
    tokenized = deduped_lines.select(words("line_text").alias("words"))
    next_words = F.slice("words", 2, greatest(size("words"), lit(0)))
    within_line_bigrams = tokenized.select(
        inline(arrays_zip("words", next_words)).alias("first_word", "second_word")
    )

    boundary_words = deduplicate_lines(
        lines.filter(has_word("line_text")),
        "file_id",
        "byte_offset",
        first_word("line_text").alias("opening"),
        last_word("line_text").alias("closing"),
    )
    cross_line_bigrams = scan(
        boundary_words,
        ["file_id"],
        ["byte_offset", "line_id"],
        first_word=preceding_non_null("closing"),
    ).select("first_word", col("opening").alias("second_word"))

    bigrams = within_line_bigrams.unionByName(cross_line_bigrams).dropna()
    return bigrams.groupBy("first_word", "second_word").agg(count("*").alias("n"))


def word_document_frequencies(file_counts: DataFrame) -> DataFrame:
    """Compute each word's total count and document frequency.

    Takes ``file_id, word, n`` and returns ``word, n, n_files``.
    """
    # The n > 0 predicate prevents n from being pruned, so Spark reuses one shuffle of the counts
    # across the query instead of tokenizing the text again for each use.
    n_files = count_if(col("n") > 0)
    return file_counts.groupBy("word").agg(
        F.sum("n").alias("n"), n_files.alias("n_files")
    )


def count_files_with_words(file_counts: DataFrame) -> DataFrame:
    """Return a single row with the number of files that contain at least one word.

    Reuses the shuffle of the counts in the same way as ``word_document_frequencies``.
    """
    return file_counts.filter(col("n") > 0).agg(count_distinct("file_id"))


def file_sizes(lines: DataFrame) -> DataFrame:
    """Compute each file's size, including line endings, and its number of lines with words.

    Returns ``file_id, n_bytes, n``. Requires a full scan of the text.
    """
    n_bytes = F.sum(_n_bytes("line_text") + 1).alias("n_bytes")
    n_lines_with_words = count_if(has_word("line_text")).alias("n")
    return materialize(lines.groupBy("file_id").agg(n_bytes, n_lines_with_words))


def split_by_file_size(
    lines: DataFrame, sizes: DataFrame, tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those of small files, partitioned by file, and those of large files.

    Small files get at least a proportional share of ``tasks`` and need no further shuffle to be
    grouped by file. Large files are not repartitioned, so no task has to collect one. Each
    non-empty output costs a scan, so small files stay with the large ones if they make up only a
    small fraction of the text.
    """
    is_small = col("n_bytes") <= SMALL_FILE_BYTES
    totals = sizes.agg(F.sum(when(is_small, col("n_bytes"))), F.sum("n_bytes"))
    small_bytes, total_bytes = totals.first()
    small_share = small_bytes / total_bytes if small_bytes else 0
    if small_share < MIN_SMALL_SHARE:
        return lines.limit(0), lines
    num_partitions = math.ceil(
        max(small_bytes / SMALL_FILE_BYTES_PER_TASK, small_share * tasks)
    )
    if small_bytes == total_bytes:
        return lines.repartition(num_partitions, "file_id"), lines.limit(0)
    large_files = broadcast_if_small(sizes.filter(~is_small).select("file_id"))
    return (
        null_safe_join(lines, large_files, ["file_id"], "left_anti").repartition(
            num_partitions, "file_id"
        ),
        null_safe_join(lines, large_files, ["file_id"], "left_semi"),
    )


def word_file_index(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Build an inverted index of the deduplicated lines, sorted by word and then file.

    Returns ``word, file_id, n, first_offset, n_files``.

    The sort shuffle also co-locates each word's postings to compute its document frequency. Only
    hot words are counted in advance and split by file, so no word takes up more than a small
    fraction of a task's rows. The text is distributed over at least ``tasks`` tasks, by default the
    session's shuffle partition count. Each small file is aggregated within one task and recomputed
    for each use, so its postings are shuffled only for the sort.
    """
    tasks = tasks or task_count(lines.sparkSession)
    small_file_lines, large_file_lines = split_by_file_size(
        lines, file_sizes(lines), tasks
    )
    small_deduped = deduplicate_lines(
        small_file_lines, "file_id", "byte_offset", "line_text"
    )
    large_deduped = deduplicate_and_repartition_lines(
        large_file_lines, "file_id", "byte_offset", tasks=tasks
    )
    postings = _build_postings(small_deduped).unionByName(
        _build_postings(large_deduped)
    )
    # Always true. Referencing every column lets both uses of the postings reuse one shuffle.
    is_posting = (col("n") > 0) & isnotnull("first_offset")
    doc_frequencies = postings.groupBy("word").agg(
        count_if(is_posting).alias("n_files")
    )
    # Fewer than max_hot_words words can each exceed 1 / max_hot_words of all postings.
    max_hot_words = HOT_WORDS_PER_TASK * tasks
    n_postings = doc_frequencies.agg(F.sum("n_files")).scalar()
    hot_words = broadcast(
        doc_frequencies.filter(col("n_files") > n_postings / max_hot_words)
    )

    partition_cols = ["word", "_hot_file"]
    return (
        null_safe_join(postings, hot_words, ["word"], "left")
        .withColumn("_hot_file", when(isnotnull("n_files"), col("file_id")))
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, "file_id")
        .withColumn(
            "n_files",
            coalesce("n_files", count("*").over(Window.partitionBy(partition_cols))),
        )
        .drop("_hot_file")
    )


def compute_idf_weights(file_counts: DataFrame, total: DataFrame) -> DataFrame:
    """Compute each word's inverse document frequency, ``ln(files / files with the word)``.

    Returns ``word, n_files, rarity``. ``total`` is the result of ``count_files_with_words``.
    """
    idf = log(total.scalar() / col("n_files"))
    return word_document_frequencies(file_counts).select(
        "word", "n_files", idf.alias("rarity")
    )


def common_words(weights: DataFrame) -> DataFrame:
    """Return the weights of the words with the highest document frequency.

    A word is included if its share of all word-file pairs exceeds its share of the broadcast
    budget, so the result stays under ``COMMON_WORDS_BYTES`` for any vocabulary.
    """
    share_of_pairs = col("n_files") / weights.agg(F.sum("n_files")).scalar()
    # With a nullable length, Spark would infer a filter and recompute the word counts for it.
    share_of_budget = (_n_bytes("word") + WEIGHT_BYTES) / COMMON_WORDS_BYTES
    return weights.filter(share_of_pairs > share_of_budget)


def file_keywords(
    file_counts: DataFrame, k: int, weights: DataFrame | None = None
) -> DataFrame:
    """Return each file's top ``k`` words by TF-IDF as ``file_id, place, word, n, score``.

    The score is ``n * ln(files / files with the word)``. Scores are compared to nine decimal places
    to ignore floating-point error, and ties are broken by word in ascending order. If the counts
    are a subset, pass ``weights`` from ``compute_idf_weights`` over the full counts.
    """
    if weights is None:
        weights = compute_idf_weights(file_counts, count_files_with_words(file_counts))
    weighted = null_safe_join(file_counts, weights.select("word", "rarity"), ["word"])
    return _top_k_words(weighted, ["file_id"], k).select(
        "file_id", "place", "word", "n", "score"
    )


def text_keywords(lines: DataFrame, k: int) -> DataFrame:
    """Compute ``file_keywords`` from lines of text without shuffling most of the word counts.

    Each small file is aggregated within one task, where its common words are scored and pruned to
    the top ``k``. Only the remaining words are joined to the full vocabulary.
    """
    sizes = file_sizes(lines)
    small_file_lines, large_file_lines = split_by_file_size(
        lines, sizes, task_count(lines.sparkSession)
    )
    small_counts = word_count(small_file_lines, by=["file_id"])
    large_counts = word_count(large_file_lines, by=["file_id"])
    weights = compute_idf_weights(
        small_counts.unionByName(large_counts), count_files_with_words(sizes)
    )

    weighted = null_safe_join(
        small_counts, broadcast(common_words(weights)), ["word"], "left"
    )
    # A word with no weight yet forms its own group, so it is never pruned.
    grouped = weighted.withColumn("_rare_word", when(isnull("rarity"), col("word")))
    candidates = _top_k_words(grouped, ["file_id", "_rare_word"], k).select(
        large_counts.columns
    )
    return file_keywords(candidates.unionByName(large_counts), k, weights)


def _top_k_words(weighted: DataFrame, by: list[str], k: int) -> DataFrame:
    """Score ``word, n, rarity`` rows by TF-IDF and return the top ``k`` per group, with ranks."""
    scored = weighted.withColumn("score", col("n") * col("rarity"))
    return top_k_per_group(
        scored, by, [F.round("score", SCORE_DECIMALS).desc(), "word"], k
    )


def _build_postings(deduped_lines: DataFrame) -> DataFrame:
    """Build ``word, file_id, n, first_offset`` postings from deduplicated lines."""
    by_word_and_file = tokenize(deduped_lines).groupBy("word", "file_id")
    return by_word_and_file.agg(
        count("*").alias("n"), F.min("byte_offset").alias("first_offset")
    )


def _n_bytes(text: str) -> Column:
    """Return the byte length of a text column, or 0 for null."""
    return coalesce(octet_length(text), lit(0))
