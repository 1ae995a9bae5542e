"""Queries that test points against the inscribed circle and against user-defined circles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tallymill.functions.arithmetic import PI_SCALE, ratio
from tallymill.functions.geometry import in_circle
from tallymill.operators import circles, points, tallies
from tallymill.plans import sql
from tallymill.sources.tables import read_table


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's squared distance from the center of the unit square."""
    return points.with_squared_distance(_read_points(spark, data_dir)).select(
        "point_id", "dist2"
    )


SQUARED_DISTANCE_SQL = f"SELECT point_id, {sql.DIST2} AS dist2 FROM sample_points"


def within_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that lie inside or on the circle inscribed in the unit square."""
    return points.filter_within_circle(_read_points(spark, data_dir)).select(
        "point_id", "x", "y"
    )


WITHIN_CIRCLE_SQL = f"SELECT point_id, x, y FROM sample_points WHERE {sql.IS_INSIDE}"


def predicate_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points inside and outside the circle per series, with the fraction inside."""
    counts_df = tallies.predicate_tally(
        _read_points(spark, data_dir), in_circle(), ["series_id"]
    )
    return counts_df.withColumn("share", ratio())


PREDICATE_TALLY_SQL = f"""
SELECT series_id, {sql.TALLY}, {sql.SHARE} AS share FROM sample_points GROUP BY series_id
"""


def unpivot_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each series' daily counts into an inside and an outside row for summing by key."""
    points_df = _read_points(spark, data_dir).withColumn(
        "received_on", to_date("received_at")
    )
    return tallies.unpivot_tally(
        tallies.predicate_tally(points_df, in_circle(), ["series_id", "received_on"])
    )


UNPIVOT_TALLY_SQL = f"""
WITH tally AS (
    SELECT series_id, received_at::DATE AS received_on, {sql.TALLY} FROM sample_points GROUP BY ALL)
SELECT series_id, received_on, true AS is_inside, n_inside AS n FROM tally
UNION ALL SELECT series_id, received_on, false, n_outside FROM tally
"""


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the daily counts of all series into one inside total and one outside total."""
    return tallies.sum_by_key(unpivot_tally(spark, data_dir), ["is_inside"])


SUM_BY_KEY_SQL = f"""
SELECT is_inside, sum(n)::BIGINT AS n FROM ({UNPIVOT_TALLY_SQL}) GROUP BY is_inside
"""


def ratio_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pi from the pooled counts of all series."""
    return tallies.ratio_estimate(predicate_tally(spark, data_dir), PI_SCALE)


RATIO_ESTIMATE_SQL = (
    f"SELECT {sql.TALLY}, {sql.ESTIMATE} AS estimate FROM sample_points"
)


def series_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of whether each series is uniform enough for an area estimate."""
    deduped_df = (
        _read_points(spark, data_dir)
        .select("point_id", "series_id", "x", "y")
        .distinct()
    )
    return points.chi_square_uniformity(deduped_df, ["series_id"])


SERIES_UNIFORMITY_SQL = """
WITH cells AS (
    SELECT series_id, count(*) AS n,
           CASE WHEN x >= 0 AND x < 1 AND y >= 0 AND y < 1
                THEN 4 * floor(4 * x) + floor(4 * y) END AS cell
    FROM (SELECT DISTINCT * FROM sample_points) GROUP BY ALL),
expected AS (
    SELECT *, sum(n) FILTER (cell IS NOT NULL) OVER (PARTITION BY series_id) / 16 AS e FROM cells)
SELECT series_id, coalesce(sum(n) FILTER (cell IS NOT NULL), 0)::BIGINT AS n_points,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_excluded,
       sum((n - e) * (n - e) / e) FILTER (cell IS NOT NULL) + (16 - count(cell)) * e AS chi_square
FROM expected GROUP BY series_id, e
"""


def approx_radius_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the p50, p90 and p99 squared distance from the center for each series."""
    return points.radius_quantiles(
        _read_points(spark, data_dir), ["series_id"], [50, 90, 99]
    )


def circle_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points inside and outside each circle, and the distinct series inside it."""
    return circles.count_points_per_circle(
        _read_points(spark, data_dir), read_table(spark, data_dir, "circles")
    )


CIRCLE_TALLIES_SQL = f"""
WITH tally AS (
    SELECT circle_id, count(x) AS n_inside,
           (SELECT count(x + y) FROM sample_points) - count(x) AS n_outside,
           count(DISTINCT series_id) AS n_series
    FROM {sql.VALID_CIRCLES} LEFT JOIN {sql.FINITE_POINTS} ON {sql.CIRCLE_CONTAINS}
    GROUP BY circle_id)
SELECT *, {sql.SHARE} AS share FROM tally
"""


def nearest_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each point to the circle with the nearest center and flag whether it lies inside."""
    return circles.nearest_circle(
        _read_points(spark, data_dir), read_table(spark, data_dir, "circles")
    )


NEAREST_CIRCLE_SQL = f"""
SELECT point_id, unnest(nearest) FROM (
    SELECT point_id, (
        SELECT {{circle_id: circle_id, dist2: {sql.CIRCLE_DIST2}, is_inside: {sql.CIRCLE_CONTAINS}}}
        FROM {sql.VALID_CIRCLES} ORDER BY {sql.CIRCLE_DIST2}, circle_id LIMIT 1) AS nearest
    FROM (SELECT DISTINCT * FROM {sql.FINITE_POINTS}))
WHERE nearest IS NOT NULL
"""


def recenter_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recenter each circle with five iterations of mean shift."""
    circles_df = read_table(spark, data_dir, "circles")
    return circles.recenter_circles(_read_points(spark, data_dir), circles_df)


RECENTER_STEPS = ",".join(f"""
step_{step + 1} AS (
    SELECT circle_id, radius, list_append(counts, count(x)) AS counts,
           center_x + coalesce(avg(x - center_x), 0) AS center_x,
           center_y + coalesce(avg(y - center_y), 0) AS center_y
    FROM step_{step} LEFT JOIN points ON {sql.CIRCLE_CONTAINS}
    GROUP BY circle_id, radius, counts, center_x, center_y)""" for step in range(6))

RECENTER_CIRCLES_SQL = f"""
WITH points AS (SELECT DISTINCT * FROM {sql.FINITE_POINTS}),
step_0 AS (SELECT *, []::BIGINT[] AS counts FROM {sql.VALID_CIRCLES}), {RECENTER_STEPS}
SELECT circle_id, step_5.center_x, step_5.center_y,
       step_6.counts[1] AS n_before, step_6.counts[6] AS n_after
FROM step_5 JOIN step_6 USING (circle_id)
"""


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_points")
