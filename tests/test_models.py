"""Tests that the models recover known structure from synthetic data."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, max_by

from tallymill.models.attribution import CorpusModel
from tallymill.models.power_laws import zipf_fit
from tallymill.models.topics import TopicModel
from tallymill.operators.words import word_count
from tallymill.plans import modelling
from tallymill.sources.scratch import ScratchTables
from tests.brute_force import read_rows, words
from tests.support import assert_rows, rows, shuffled_bytes

TOPIC_NAMES = ["sea", "farm", "town", "sky", "wood"]
LINES_SCHEMA = "file_id bigint, corpus_id bigint, line_text string"


@pytest.fixture(scope="module")
def themed_lines(frame):
    """Generate files that mix their corpus's topic words, common words and one unique word."""
    rng = random.Random(2)
    lines = []
    for file_id in range(200):
        corpus_id = file_id % len(TOPIC_NAMES)
        topic_words = [
            f"{TOPIC_NAMES[corpus_id]}-{rng.randrange(25)}" for _ in range(30)
        ]
        common = [f"common-{rng.randrange(5)}" for _ in range(60)]
        lines.append(
            (file_id, corpus_id, " ".join([*topic_words, *common, f"own-{file_id}"]))
        )
    return frame([*lines, (200, None, "common-1"), (201, None, None)], LINES_SCHEMA)


def test_fit_zipf_recovers_exact_power_law(frame):
    counts = [(1, f"w{rank}", 60 // rank) for rank in range(1, 7)] + [
        (2, "a", 3),
        (2, "b", 3),
    ]
    fits = zipf_fit(
        frame(counts, "corpus_id bigint, word string, n bigint"), ["corpus_id"]
    )
    assert_rows(fits, [(1, 6, -1.0, math.log(60), 1.0), (2, 2, None, None, None)])


def test_held_out_files_are_attributed_to_their_corpus(themed_lines):
    held_out = col("file_id").between(150, 199)
    model = CorpusModel.train(themed_lines.filter(~held_out))
    preds = model.attribute(themed_lines.filter(held_out))
    assert_rows(
        preds.drop("log_score"), [(file_id, file_id % 5) for file_id in range(150, 200)]
    )


def test_prior_can_select_corpus_with_no_matching_words(frame):
    training = frame(
        [(1, 1, "a"), *[(2, 3, None)] * 9, *[(3, 2, "b")] + [(3, 2, "")] * 8],
        LINES_SCHEMA,
    )
    preds = CorpusModel.train(training).attribute(
        frame([(9, None, "a unseen")], LINES_SCHEMA)
    )
    assert_rows(preds, [(9, 2, math.log(9 / 19) + math.log(1 / 4))])


def assert_topics_recovered(lines, file_labels):
    topics = TopicModel(n_topics=10, n_leading_words=5, max_part_words=500).fit(
        word_count(lines, by=["file_id"])
    )
    top_words = topics.leading_words.collect()
    labels = {row.topic: row.word.split("-")[0] for row in top_words if row.place == 1}
    assert set(labels.values()) >= set(file_labels.values())

    mixtures = topics.file_mixes
    main_topic = dict(
        mixtures.groupBy("file_id").agg(max_by("topic", "weight")).collect()
    )
    correct = [labels[main_topic[file]] == label for file, label in file_labels.items()]
    assert sum(correct) >= 0.9 * len(correct)
    assert sum(
        row.word.startswith(labels[row.topic]) for row in top_words
    ) >= 0.8 * len(top_words)


def make_topic_text(topic, n_words, rng):
    return " ".join(f"{topic}-{rng.randrange(25)}" for _ in range(n_words))


def test_recovers_topics_despite_common_words(themed_lines):
    assert_topics_recovered(
        themed_lines, {file: TOPIC_NAMES[file % 5] for file in range(200)}
    )


@pytest.mark.parametrize("n_themes", [2, 3])
def test_recovers_topics_with_high_document_frequency(frame, n_themes):
    rng = random.Random(n_themes)
    labels = {file: TOPIC_NAMES[file % n_themes] for file in range(300)}
    lines = [
        (file, None, make_topic_text(label, 40, rng)) for file, label in labels.items()
    ]
    assert_topics_recovered(frame(lines, LINES_SCHEMA), labels)


def test_recovers_rare_topic_in_large_vocabulary(frame):
    """All 42,000 background words have a higher document frequency than any topic word."""
    rng = random.Random(0)
    background_words = [f"other-{i}" for i in range(42_000)]
    lines = [
        (file, None, " ".join(background_words[file % 6 :: 6])) for file in range(30)
    ]
    lines += [(file, None, make_topic_text("sea", 3000, rng)) for file in range(30, 34)]
    assert_topics_recovered(
        frame(lines, LINES_SCHEMA), dict.fromkeys(range(30, 34), "sea")
    )


def test_training_pass_does_not_shuffle_counts_or_single_file_words(spark, monkeypatch):
    shuffle_sizes = []
    original_keep = ScratchTables.keep

    def instrumented_keep(scratch, df):
        shuffle_sizes[-1] += shuffled_bytes(df)
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchTables, "keep", instrumented_keep)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    counts = spark.range(100_000).selectExpr(
        "id DIV 100 AS file_id",
        "string(if(id % 100 < 20, id % 100, id)) AS word",
        "1 + pmod(xxhash64(id), 1000) AS n",
    )
    for passes in (1, 2):
        shuffle_sizes.append(0)
        TopicModel(passes=passes).fit(counts)
    assert 0 < shuffle_sizes[1] - shuffle_sizes[0] < counts.count() / 2


def test_topics_are_independent_of_block_size(themed_lines, monkeypatch):
    counts = word_count(themed_lines, by=["file_id"])
    fits = []
    monkeypatch.setattr(type(counts.sparkSession.sparkContext), "defaultParallelism", 1)
    for block_cells in (10**6, 700):
        monkeypatch.setattr("tallymill.models.topics.BLOCK_CELLS", block_cells)
        topics = TopicModel(passes=2, n_leading_words=1000).fit(counts)
        weight_rows = rows(topics.file_mixes) + rows(topics.leading_words.drop("place"))
        fits.append({row[:2]: row[2] for row in weight_rows})
    assert fits[0] == pytest.approx(fits[1], abs=1e-4)
    assert all((0, f"own-{file_id}") in fits[1] for file_id in range(200))


def test_topic_weights_sum_to_one_for_each_file_with_non_stop_words(spark, data_dir):
    stop_words = {entry["word"] for entry in read_rows(data_dir, "stop_words")}
    lines = read_rows(data_dir, "text_lines")
    files = {
        line["file_id"] for line in lines if set(words(line["line_text"])) - stop_words
    }

    totals = Counter()
    for row in modelling.word_topics(spark, data_dir).collect():
        assert 0 < row.weight <= 1
        if row.kind == "file":
            totals[row.file_id] += row.weight
        else:
            assert row.word not in stop_words
    assert dict(totals) == pytest.approx(dict.fromkeys(files, 1.0))
