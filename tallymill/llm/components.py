"""Connected components using only DataFrame operations.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and in practice a chain of
any length converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from tallymill.operators.joins import is_small, null_safe_join
from tallymill.sources.scratch import ScratchTables


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``node, component`` rows, labelling each node with the smallest node it can reach.

    ``edges`` must have two columns of the same orderable, non-nested type. Self-loops and edges
    with a null endpoint are ignored. The result is backed by a table in ``scratch``.
    """
    node_cols = edges.columns
    edges_df = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("parent")
    )
    edges_df = scratch.keep(edges_df.filter("node != parent").distinct())
    join_hint = None
    while not _is_star_forest(edges_df):
        join_hint = join_hint or ("broadcast" if is_small(edges_df) else "merge")
        prev_df = edges_df
        edges_df = scratch.keep(
            _small_star(_large_star(edges_df, join_hint), join_hint)
        )
        scratch.release(prev_df)
    roots_df = edges_df.select("parent", "parent").distinct()
    return edges_df.union(roots_df).toDF("node", "component")


def _large_star(edges_df: DataFrame, join_hint: str) -> DataFrame:
    """Replace each edge's parent with that parent's smallest neighbour, if it is smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "parent")
    joined_df = null_safe_join(
        edges_df, min_neighbours_df.hint(join_hint), ["parent"], "left"
    )
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame, join_hint: str) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = null_safe_join(
        edges_df, _min_neighbours(edges_df).hint(join_hint), ["node"]
    )
    star_df = joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return star_df.distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node is either a root or a leaf with exactly one parent."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, as_child, as_parent)"
    )
    counts_df = roles_df.groupBy("node").agg(
        (F.sum("as_child") + F.max("as_parent")).alias("n")
    )
    return counts_df.filter("n > 1").count() == 0
