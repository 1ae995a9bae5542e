import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallymill.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows, final_plan

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def brute_force(probability, mean):
    count, cdf = -1, 0.0
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


@pytest.fixture(scope="module")
def docs(frame):
    sources = ["web"] * 8 + ["books", None]
    return frame(
        [(n, "x" * 10, sources[n % 10]) for n in range(20_000)], DOCS_WITH_SOURCE_SCHEMA
    )


def test_quantiles_match_brute_force(frame):
    means = [1e-9, 0.3, 1, 7.5, 499.0, 501.0, 20_000.0]
    probabilities = [1e-9, 0.1, 0.5, 0.97, 1 - 1e-7]
    cases = [
        (probability, float(mean)) for probability in probabilities for mean in means
    ]
    result_df = frame(cases, "p double, mean double").select(
        "*", poisson_quantile(col("p"), col("mean"))
    )
    assert_rows(result_df, [(*case, brute_force(*case)) for case in cases])


def test_poisson_sampling_matches_source_weights(docs):
    rates_df = compute_sampling_rates(
        docs, {"web": 2, "books": 1, None: 1, "absent": 5}, scale=2
    )
    assert_rows(
        rates_df.select("source", "rate"), [("web", 1.25), ("books", 5.0), (None, 5.0)]
    )
    mixed_rows = mix_sources(docs, rates_df).collect()
    expected = {"web": 20_000, "books": 10_000, None: 10_000}
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        expected, rel=0.03
    )
    n_distinct_web_docs = len({row.doc_id for row in mixed_rows if row.source == "web"})
    assert n_distinct_web_docs / 16_000 == pytest.approx(1 - math.exp(-1.25), abs=0.015)
    assert sum(row.source == "web" for row in mixed_rows[:2000]) == pytest.approx(
        1000, rel=0.1
    )
    assert sum(row.doc_id for row in mixed_rows[:2000]) / 2000 == pytest.approx(
        10_000, rel=0.05
    )


def test_row_order_depends_on_seed_not_partitioning(docs):
    docs = docs.filter("doc_id < 500")
    rates_df = compute_sampling_rates(docs)
    mixed_df = mix_sources(docs, rates_df)
    assert mixed_df.collect() == mix_sources(docs.repartition(5), rates_df).collect()
    assert mixed_df.collect() != mix_sources(docs, rates_df, seed=1).collect()
    assert "Python" not in final_plan(mixed_df)


def test_handles_edge_case_rows_and_extreme_sampling_rate(frame):
    docs = [
        (None, "x", "tiny"),
        (1, None, "void"),
        (2, "", "void"),
        (3, "y" * 10_000, "unnamed"),
    ]
    docs_df = with_conflicting_columns(frame([*docs, docs[0]], DOCS_WITH_SOURCE_SCHEMA))
    mixed_df = mix_sources(
        docs_df, compute_sampling_rates(docs_df, {"tiny": 1, "void": 1})
    )
    copy_counts = Counter((row.source, row.copy) for row in mixed_df.collect())
    assert len(copy_counts) == pytest.approx(5001, rel=0.05)
    assert copy_counts == {
        ("tiny", copy_index + 1): 2 for copy_index in range(len(copy_counts))
    }
    assert_conflicting_columns_preserved(mixed_df)


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(docs, {"web": -1})
