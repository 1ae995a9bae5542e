import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.cgk import calibrate_hash, find_best_substring_match
from tallymill.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, final_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(passage, text):
    column = list(range(len(passage) + 1))
    best = (len(passage), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, passage_word in enumerate(passage):
            column.append(
                min(
                    prev_column[i] + (word != passage_word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(passage, n_edits, rng):
    passage = list(passage)
    for _ in range(n_edits):
        index, (n_deleted, n_inserted) = rng.randrange(len(passage)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        passage[index : index + n_deleted] = words(n_inserted, rng.random())
    return passage


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=20), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_brute_force(passage, text):
    assert find_best_substring_match(passage, text) == brute_force(passage, text)


@pytest.mark.parametrize("index_words", [500_000, 300])
def test_meets_target_recall_without_false_positives(frame, index_words):
    rng = random.Random(0)
    items = [words(8 + 3 * n, n) for n in range(19)]
    docs = []
    expected = set()
    for doc_id in range(600):
        item_id = doc_id % len(items)
        item, max_edits = items[item_id], len(items[item_id]) // 5
        prefix, suffix = (words(rng.choice([0, 25]), rng.random()) for _ in range(2))
        text = (
            prefix
            + apply_random_edits(
                item, rng.choice([0, max_edits, max_edits, max_edits + 3]), rng
            )
            + suffix
        )
        docs.append((doc_id, " ".join(text)))
        if (distance := brute_force(item, text)[0]) <= max_edits:
            expected.add((doc_id, item_id, distance))
    items_df = frame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    rows = find_leaks(
        frame(docs, DOCS_SCHEMA), items_df, LeakSearchConfig(index_words=index_words)
    ).collect()
    actual = {
        (row.doc_id, leak.item_id, leak.edits) for row in rows for leak in row.leaks
    }
    assert (
        actual <= expected
        and len(actual) >= 0.99 * len(expected)
        and len(expected) < len(docs)
    )
    assert {leak for leak in expected if leak[2] == 0} <= actual


def test_higher_recall_requires_more_hash_tables():
    assert calibrate_hash(40, 8, 0.5).n_tables < calibrate_hash(40, 8, 0.999).n_tables


def test_handles_edge_case_rows(frame):
    item = "Is the Straße, on average, wider than the café’s door?"
    long_item = words(200, "long item")
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, "?!"),
        (4, " ".join(long_item)),
    ]
    items += [(5, "solitary"), (6, "今天天气很好我们去公园")]
    docs = [
        *[
            (1, None),
            (2, ""),
            (3, item.upper()),
            (3, item.upper()),
            (None, item.replace(" ", "\n")),
        ],
        *[
            (4, "is the strasse on average"),
            (5, "wider than the café s door"),
            (6, "Solitary!"),
        ],
        *[
            (7, f"{make_text(100_000, 'long')} {' '.join(long_item[150:])}"),
            (8, "他说今天天气真好我们去公园吧"),
        ],
    ]
    result_df = find_leaks(
        with_conflicting_columns(frame(docs, DOCS_SCHEMA)), frame(items, ITEMS_SCHEMA)
    )
    exact_matches = [(None, 0, 0, 11), (1, 0, 0, 11)]
    assert {
        row.doc_id: [tuple(leak) for leak in row.leaks] for row in result_df.collect()
    } == {
        **{1: [], 2: [], 3: exact_matches, None: exact_matches, 4: [], 5: []},
        **{6: [(5, 0, 0, 1)], 7: [(4, 3, 0, 100_050)], 8: [(6, 0, 1, 13)]},
    }
    assert_conflicting_columns_preserved(result_df)


def test_drop_contaminated_preserves_columns_without_shuffle(frame):
    docs = [(1, make_text(30, 1), "a"), (1, make_text(30, 2), "b"), (2, None, "c")]
    clean_df = drop_contaminated(
        frame(docs, f"{DOCS_SCHEMA}, leaks string"),
        frame([(9, make_text(20, 1))], ITEMS_SCHEMA),
    )
    assert_rows(clean_df, docs[1:])
    assert "Exchange" not in final_plan(clean_df)
