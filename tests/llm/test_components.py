import random

import numpy as np
import pytest

from tallymill.llm.arrays import union_components
from tallymill.llm.components import connected_components
from tallymill.sources.scratch import ScratchTables
from tests.llm.samples import min_component_ids
from tests.support import assert_rows


def make_graph_edges():
    rng = random.Random(0)
    nodes = rng.sample(range(300), 300)
    chain = list(zip(nodes[:40], nodes[1:41]))
    star = [(nodes[50], leaf) for leaf in nodes[51:200]]
    return chain + star + [tuple(rng.sample(nodes[200:], 2)) for _ in range(60)]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_components_match_brute_force(spark, frame, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "tallymill.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    edges = make_graph_edges()
    edges_df = frame(
        edges * 2 + [(900, 900), (901, None), (None, None)], "a bigint, b bigint"
    )
    expected = min_component_ids(range(300), edges)
    result_df = connected_components(edges_df, ScratchTables(spark, "test"))
    assert_rows(result_df, {(node, expected[node]) for edge in edges for node in edge})


def test_incremental_union_matches_brute_force():
    edges, labels = make_graph_edges(), np.arange(300)
    for batch in np.array_split(np.array(edges), 7):
        union_components(labels, *batch.T)
    assert labels.tolist() == min_component_ids(range(300), edges)
