import random

import pytest

from tallymill.llm.queries import toxicity_scores
from tallymill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.samples import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults.
INSULTS = ["grumbleworm", "snarfle", "blorp"]
VOCABULARY = words(300, "harmless")


def make_synthetic_document(seed, is_toxic):
    rng = random.Random(seed)
    sentences = [rng.choices(VOCABULARY, k=8) for _ in range(rng.randint(1, 20))]
    if is_toxic:
        rng.choice(sentences)[3] = rng.choice(INSULTS)
    return " ".join(" ".join(sentence) + "." for sentence in sentences)


@pytest.fixture(scope="module")
def examples(frame):
    docs = [(n, make_synthetic_document(n, n % 5 == 0)) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    docs += [docs[0], (400, None), (401, ""), (None, "no id")]
    labels += [(0, 0), (1, None), (2, 7), (400, 1), (401, 1), (None, 1), (999, 1)]
    return with_conflicting_columns(frame(docs, DOCS_SCHEMA)), with_conflicting_columns(
        frame(labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_learns_toxic_sentences_from_document_labels(frame, model):
    unseen_docs = [
        (n, make_synthetic_document(n, n % 2 == 0)) for n in range(1000, 1100)
    ]
    for row in score_toxicity(frame(unseen_docs, DOCS_SCHEMA), model).collect():
        assert row.predicted == len(row.offences) == (row.doc_id % 2 == 0)
        for toxic_span in row.offences:
            assert toxic_span.sentence == row.text[toxic_span.start : toxic_span.end]
            assert toxic_span.sentence.split()[3] in INSULTS


def test_detects_isolated_insults_that_only_cooccur_in_training(frame):
    def make_toxic_suffix(n):
        return f" {INSULTS[0]}. {INSULTS[1 + n % 2]}." if n % 5 == 0 else ""

    docs = [
        (n, make_synthetic_document(n, False) + make_toxic_suffix(n))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    model = train_toxicity(frame(docs, DOCS_SCHEMA), frame(labels, LABELS_SCHEMA))
    unseen_df = frame(
        list(enumerate([*INSULTS, make_synthetic_document(1000, False)])), DOCS_SCHEMA
    )
    predictions_df = score_toxicity(unseen_df, model).select("doc_id", "predicted")
    assert_rows(predictions_df, [(0, 1), (1, 1), (2, 1), (3, 0)])


def test_predicts_non_toxic_when_no_cue_explains_labels(frame):
    docs_df = frame([(1, "alpha"), (2, "omega")], DOCS_SCHEMA)
    model = train_toxicity(docs_df, frame([(1, 1), (2, 0)], LABELS_SCHEMA))
    assert_rows(score_toxicity(docs_df, model).select("predicted").distinct(), [(0,)])


def test_scores_combine_by_noisy_or(frame, model):
    scaled_model = model._replace(
        weights=model.weights / model.weights.max() * -model.bias
    )
    docs = [(1, "Snarfle!"), (2, "Blorp?"), (3, "Snarfle! Blorp?")]
    scores = dict(
        score_toxicity(frame(docs, DOCS_SCHEMA), scaled_model)
        .select("doc_id", "score")
        .collect()
    )
    assert 1 - scores[3] == pytest.approx((1 - scores[1]) * (1 - scores[2]))


def test_scores_and_filters_edge_case_rows(frame, model):
    long_text = (
        " ".join(make_synthetic_document(n, False) for n in range(1000)) + " You BLORP"
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "\n..."),
        (None, "é 😀 snarfle"),
        (5, long_text),
        (6, "ok"),
        (6, "ok"),
    ]
    docs_df = with_conflicting_columns(frame(docs, DOCS_SCHEMA))
    assert_rows(
        score_toxicity(docs_df, model).filter("score = 0").select("doc_id"),
        [(1,), (2,)],
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert_rows(non_toxic_df.select("doc_id"), [(1,), (2,), (3,), (6,), (6,)])
    assert_conflicting_columns_preserved(non_toxic_df)


def test_trains_model_under_tight_limits(examples):
    config = TrainingConfig(max_documents=200, max_cues=5, max_occurrences=40)
    assert 0 < len(train_toxicity(*examples, config).cues) <= 5


def test_predicts_non_toxic_without_positive_examples(examples):
    docs_df, labels_df = examples
    model = train_toxicity(docs_df, labels_df.filter("toxic = 0"))
    assert_rows(
        score_toxicity(docs_df, model).select("score", "predicted").distinct(),
        [(0.0, 0)],
    )


def test_held_out_recall_and_precision(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    predictions_df = (
        toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = {
        (toxic, predicted): n
        for toxic, predicted, n in predictions_df.groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0)
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix.get((0, 1), 0)
    )
