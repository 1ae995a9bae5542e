"""Test the queries and the pipeline against generated, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from tallymill.llm import queries
from tallymill.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.samples import make_text, sql_rows, with_conflicting_columns, words
from tests.support import assert_rows

# The expected leading columns of each query's output schema.
EXPECTED_SCHEMAS = {
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.source_mix: f"{SCHEMAS['documents']}, copy bigint, shuffle_key bigint",
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.repeated_spans: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.embedding_groups: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    corpus_pipeline.run: SCHEMAS["documents"],
}

STATEMENTS = {
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.language_model_scores: queries.UNIGRAM_SCORES_SQL,
    queries.url_verdicts: queries.URL_RULE_MATCHES_SQL,
    queries.embedding_groups: queries.EMBEDDING_GROUPS_SQL,
}

PASSAGE = make_text(60, "passage")
ITEM = make_text(20, "item")
# "Blorp" is a placeholder for a toxic word.
TEXTS = [
    *[(n, f"{make_text(30, n)}. {'You blorp!' * (n % 3 == 0)}") for n in range(60)],
    *[
        (60, make_text(99, "copy")),
        (61, make_text(99, "copy")),
        (62, make_text(100, "copy")),
    ],
    *[(63, f"{make_text(50, 63)}<{PASSAGE}>"), (64, f"[{PASSAGE}]{make_text(50, 64)}")],
    *[
        (65, f"{make_text(40, 65)} {ITEM.upper()}"),
        (66, "Such a blorp."),
        (67, None),
        (68, ""),
    ],
    *[(69, "twice"), (69, "twice"), (None, "no id"), (70, make_text(40_000, "long"))],
]
EDGE_CASE_TABLES = {
    "documents": [
        (n, text, None, "web" if n and n % 2 else None, None) for n, text in TEXTS
    ],
    "labels": [(n, None, int(n % 3 == 0)) for n in range(60)] + [(None, None, None)],
    "benchmark": [(1, ITEM), (None, None)],
    "pages": [(1, "http://A.example.org/es/1", "<p>x")] * 2 + [(None, None, None)],
    "embeddings": [
        (1, [1, 0], None),
        (2, [9, 1], 1),
        (2, [9, 1], 1),
        (3, [0, 0], 1),
        (4, None, 1),
    ],
}


def write_tables(output_dir, tables):
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    return {
        "generated": f"{data_root}/sf0.001",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward-corpus"), EDGE_CASE_TABLES
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty-corpus"), {}),
    }


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def checks(request, spark, folders):
    """Validate every query against one dataset. The inputs are tiny, so checks run concurrently."""
    data_dir = folders[request.param]

    def validate_query(query):
        result_df = query(spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            EXPECTED_SCHEMAS[query]
        )
        assert bool(result_df.collect()) == (request.param != "empty")
        if expected := query in STATEMENTS and sql_rows(STATEMENTS[query], data_dir):
            assert_rows(
                result_df.select(result_df.columns[: len(expected[0])]), expected
            )

    with ThreadPoolExecutor() as pool:
        return {
            query: pool.submit(validate_query, query)
            for query in reversed(EXPECTED_SCHEMAS)
        }


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_matches_expected_schema_and_reference_sql(checks, query):
    checks[query].result()


def test_reports_repeated_passages_over_fifty_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    above_threshold, at_threshold = (
        " ".join(word[:4] for word in words(n, n)) for n in (51, 50)
    )
    assert len(above_threshold) < 398 and len(PASSAGE) >= 400
    texts = [
        above_threshold,
        above_threshold,
        at_threshold,
        at_threshold,
        PASSAGE,
        PASSAGE,
        make_text(200, "alone"),
        "",
    ]
    docs = [(n, f"{n} {text} {n}") for n, text in enumerate(texts)]
    result_df = queries.repeated_spans(
        spark, write_tables(tmp_path, {"documents": [*docs, (8, None)]})
    )
    assert_rows(
        result_df.select(
            "doc_id", "n_removed", "has_repeated_passage", "n_passage_words"
        ),
        [
            *[(n, 0, True, 51) for n in (0, 1)],
            *[(n, len(PASSAGE) + 2, True, 60) for n in (4, 5)],
            *[(n, 0, False, 0) for n in (2, 3, 6, 7, 8)],
        ],
    )


def test_each_pipeline_stage_removes_expected_content(spark, folders):
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, folders["awkward"], "documents")
    )
    toxic_ids, expected = [*range(0, 60, 3), 66], list(TEXTS)
    deduplicated_texts = {63: f"{make_text(50, 63)}<>", 64: f"[]{make_text(50, 64)}"}
    stage_changes = [
        (toxic_ids, {}),
        ([61, 62, 69], {}),
        ([], deduplicated_texts),
        ([65], {}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        for doc_id in dropped_ids:
            expected.remove((doc_id, dict(expected)[doc_id]))
        expected = [
            (doc_id, updated_texts.get(doc_id, text)) for doc_id, text in expected
        ]
        result_df = stage(spark, docs_df, folders["awkward"])
        assert result_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(result_df.toArrow())
        assert_rows(docs_df.select("doc_id", "text"), expected)
