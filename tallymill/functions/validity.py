"""Row-level validation rules. Each returns a rejection reason, or null for a valid row."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, try_add, when

from tallymill.functions.text import COUNT_LINE_PATTERN, WORD_PATTERN


def range_rejection_reason() -> Column:
    """Validate that a range is non-empty and its indices lie between 1 and the maximum bigint."""
    offset = col("start_offset")
    size = col("range_size")
    return (
        when(offset.isNull(), "null offset")
        .when(size.isNull(), "null size")
        .when(offset < 0, "negative offset")
        .when(size <= 0, "size is not positive")
        .when(
            try_add(offset.cast("bigint"), size).isNull(), "last index exceeds a bigint"
        )
    )


def report_rejection_reason() -> Column:
    """Validate that a task report has a non-null ``is_inside`` and a non-negative count."""
    return when(isnull("is_inside"), "null side").otherwise(_count_rejection_reason())


def partial_count_rejection_reason() -> Column:
    """Validate that a partial count has a non-empty word and a non-negative count."""
    word = col("word")
    return (
        when(word.isNull(), "null word")
        .when(word == "", "empty word")
        .otherwise(_count_rejection_reason())
    )


def count_line_rejection_reason(line_col: str = "raw_line") -> Column:
    """Validate that an exported line is exactly a word, a tab and 1 to 18 ASCII digits."""
    text = col(line_col)
    return (
        when(text.isNull(), "null line")
        .when(text.rlike(COUNT_LINE_PATTERN), None)
        .when(~text.rlike(r"\A[^\t]*\t[^\t]*\z"), "not two fields")
        .when(~text.rlike(rf"\A{WORD_PATTERN}\t"), "malformed word")
        .otherwise("malformed count")
    )


def key_value_rejection_reason(key: str, value: str) -> Column:
    """Validate that the key and value are non-null, since key-value files cannot store nulls."""
    return when(isnull(key), "null key").when(isnull(value), "null value")


def _count_rejection_reason() -> Column:
    return when(isnull("n"), "null count").when(col("n") < 0, "negative count")
