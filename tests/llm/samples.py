"""Synthetic texts and tables for the corpus operator tests."""

import random
import string

import duckdb

from tallymill.llm.tables import SCHEMAS

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "fingerprint",
    "content",
    "key",
    "count",
    "component",
    "bucket",
    "copies",
    "rate",
    "identity",
    "share",
    "scored",
    "_origin",
    "a.b c",
]


def words(n_words, seed):
    """Generate a deterministic sequence of ``n_words`` random words, specific to the seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]


def make_text(n_words, seed):
    return " ".join(words(n_words, seed))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df):
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in df.collect()
    } == {("mine",) * len(CONFLICTING_COLUMNS)}


def sql_rows(statement, data_dir):
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(statement).fetchall()


def min_component_ids(ids, edges):
    """Return the smallest non-null id in each node's connected component.

    Edges are pairs of indices into ``ids``.
    """
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
