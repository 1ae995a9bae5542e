"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements."""


def tokenize_sql(text_col: str) -> str:
    return rf"regexp_extract_all({text_col}, '[^ \t\n\r\f]+')"


def reversed_digits_sql(index_col: str, base: int, start: int, stop: int) -> str:
    """Build SQL for the integer formed by reversing an index's digits ``start`` to ``stop - 1``."""
    terms = (
        f"({index_col} // {base**pos} % {base})::UBIGINT * {base ** (stop - 1 - pos)}::UBIGINT"
        for pos in range(start, stop)
    )
    return f"({' + '.join(terms)})"


def halton_point_sql(index_col: str) -> str:
    """Build SQL for the ``x, y`` columns of the Halton point at a non-negative index."""
    x = f"{reversed_digits_sql(index_col, 2, 0, 63)}::DOUBLE / {2**63}::DOUBLE"
    head = reversed_digits_sql(index_col, 3, 0, 33)
    tail = reversed_digits_sql(index_col, 3, 33, 40)
    y = f"({head} + {tail} / {3**7}) / {3**33}"
    return f"{x} AS x, {y} AS y"


WORDS = tokenize_sql("line_text")
TOKENS = f"(SELECT *, unnest({WORDS}) AS word FROM text_lines)"
TOKENS_OF_DISTINCT_LINES = f"""(
    SELECT *, unnest({WORDS}) AS word FROM (SELECT DISTINCT * FROM text_lines))"""
IS_STOP_WORD = "word IN (SELECT word FROM stop_words WHERE word IS NOT NULL)"
CONFIGURED_STOP_WORDS = r"""(
    SELECT DISTINCT corpus_id, unnest(regexp_extract_all(stop_config, '[^, \t\n\r\f]+')) AS word
    FROM corpora)"""

VALID_PARTIAL_COUNTS = "(SELECT * FROM partial_counts WHERE word <> '' AND n >= 0)"
VALID_EXPORT_LINES = r"""(
    SELECT export_id, line_no, split_part(raw_line, chr(9), 1) AS word,
           TRY_CAST(split_part(raw_line, chr(9), 2) AS BIGINT) AS n
    FROM count_exports WHERE regexp_full_match(raw_line, '[^ \t\n\r\f]+\t[0-9]{1,18}'))"""

DIST2 = "((x - 0.5) * (x - 0.5) + (y - 0.5) * (y - 0.5))"
IS_INSIDE = f"({DIST2} <= 0.25)"
TALLY = f"count(*) FILTER ({IS_INSIDE}) AS n_inside, count(*) FILTER (NOT {IS_INSIDE}) AS n_outside"
SHARE = "n_inside / nullif(n_inside::DOUBLE + n_outside, 0)"
ESTIMATE = "4 * n_inside::DOUBLE / nullif(n_inside::DOUBLE + n_outside, 0)"

VALID_RANGES = f"""(
    SELECT * FROM index_ranges
    WHERE start_offset >= 0 AND range_size > 0 AND start_offset::HUGEINT + range_size < {2**63})"""


def range_points_sql(ranges_sql: str) -> str:
    """Build SQL that explodes ``ranges_sql`` into one row per index, adding ``idx, x, y``."""
    return f"""(
    SELECT *, {halton_point_sql("idx")}
    FROM (SELECT *, start_offset + unnest(generate_series(1, range_size)) AS idx FROM {ranges_sql}))"""


RANGE_POINTS = range_points_sql(VALID_RANGES)

IS_VALID_REPORT = "coalesce(is_inside IS NOT NULL AND n >= 0, false)"
CURRENT_REPORTS = f"""(
    SELECT * FROM task_tallies WHERE {IS_VALID_REPORT}
    QUALIFY row_number() OVER (
        PARTITION BY job_id, task_id, is_inside ORDER BY attempt DESC, n DESC) = 1)"""

FINITE_POINTS = "(SELECT * FROM sample_points WHERE isfinite(x) AND isfinite(y))"
VALID_CIRCLES = """(
    SELECT * FROM circles
    WHERE isfinite(center_x) AND isfinite(center_y) AND isfinite(radius) AND radius >= 0)"""
CIRCLE_DIST2 = "((x - center_x) * (x - center_x) + (y - center_y) * (y - center_y))"
CIRCLE_CONTAINS = f"({CIRCLE_DIST2} <= radius * radius)"
