"""Word tokenization and normalization, plus parsers for stop-word lists and word-count lines."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    collate,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substring_index,
    when,
)

# Word delimiters: space, tab, line feed, carriage return and form feed.
SEPARATORS = r" \t\n\r\f"

WORD_PATTERN = rf"[^{SEPARATORS}]+"
STOP_WORD_PATTERN = rf"[^,{SEPARATORS}]+"

# 18 digits always fit in a bigint. Use "\z" because "$" also matches before a trailing newline.
COUNT_LINE_PATTERN = rf"\A{WORD_PATTERN}\t[0-9]{{1,18}}\z"

# The lookbehind ensures each punctuation run is tried once, so long words match in linear time.
OUTER_PUNCTUATION_PATTERN = r"\A\p{P}+|(?<!\p{P})\p{P}++\z"


def words(text: Column | str) -> Column:
    """Tokenize text into words, in order and without normalization. Returns null for null text."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def has_word(text: Column | str) -> Column:
    """Check whether the text contains a word, stopping at the first match."""
    return rlike(text, lit(WORD_PATTERN))


def first_word(text: Column | str) -> Column:
    """Return the first word, or an empty string if there is none."""
    return regexp_extract(text, WORD_PATTERN, 0)


def last_word(text: Column | str) -> Column:
    """Return the last word by backtracking from the end, or an empty string if there is none."""
    return regexp_extract(text, rf"(?s)\A(?:.*[{SEPARATORS}])?({WORD_PATTERN})", 1)


def normalize_word(word: Column | str) -> Column:
    """Strip leading and trailing punctuation and apply locale-independent lowercasing."""
    stripped = regexp_replace(word, OUTER_PUNCTUATION_PATTERN, "")
    return lower(collate(stripped, "UNICODE")).cast("string")


def parse_stop_words_column(stop_words: Column | str) -> Column:
    """Parse a column of comma- or whitespace-delimited stop words into a deduplicated array."""
    return array_distinct(regexp_extract_all(stop_words, lit(STOP_WORD_PATTERN), 0))


def parse_stop_words_arg(stop_words: str) -> list[str]:
    """Parse a job argument of comma- or whitespace-delimited stop words into a list."""
    return re.findall(STOP_WORD_PATTERN, stop_words)


def parse_count_line(line: Column | str) -> tuple[Column, Column]:
    """Parse a ``word<TAB>count`` line into ``word`` and ``n``. Both are null if it is malformed."""
    is_valid = rlike(line, lit(COUNT_LINE_PATTERN))
    return (
        when(is_valid, substring_index(line, "\t", 1)).alias("word"),
        when(is_valid, substring_index(line, "\t", -1).try_cast("bigint")).alias("n"),
    )
