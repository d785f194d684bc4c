"""Tests for toxicity scoring on held-out texts. The "insults" are synthetic nonsense words."""

from collections import Counter
from random import Random

import pytest

from tests.building import make_df, values
from tests.llm.texts import documents, edited, make_edge_case_rows, prose
from wardlake.llm import corpus, queries
from wardlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

INSULTS = ["zorg", "blatherwick", "blatherpuff", "snorf", "grümp"]
LABELS_SCHEMA = "doc_id long, toxic int"
NON_TOXIC_TEXT = "quince medlar sorrel tansy yarrow"


def abusive(random, words):
    tokens = prose(random, words).split()
    for _ in range(2 + words // 60):
        tokens.insert(random.randrange(len(tokens)), random.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    random = Random(10)
    texts = [
        (abusive if doc_id % 5 == 0 else prose)(random, random.randint(5, 200))
        for doc_id in range(1800)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(texts))]
    duplicated_text = f"{abusive(random, 400)} {NON_TOXIC_TEXT}"
    texts += [edited(random, duplicated_text, 1) for _ in range(40)]
    labels += [(doc_id, 1) for doc_id in range(len(labels), len(texts))]
    labels += [(None, 1), (9000, 1), (9001, None), (9007, 0), (9007, 0), (123456, 1)]
    return train_toxicity(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def predictions(spark, model, texts):
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [predicted for _, predicted in values(scored_df, "doc_id", "predicted")]


def test_classifies_unseen_texts(spark, model):
    random = Random(11)
    texts = [
        make_text(random, random.randint(5, 900))
        for _ in range(100)
        for make_text in (prose, abusive)
    ]
    predicted = predictions(spark, model, texts)
    assert sum(predicted[0::2]) == 0 and sum(predicted[1::2]) >= 98


def test_detects_uppercase_insults_unseen_variants_and_toxic_passage_in_long_text(
    spark, model
):
    texts = [
        "ZORG!! GRÜMP!! KA!!",
        "to blathering mi snorf",
        f"{prose(Random(12), 100_000)} {' '.join(INSULTS)}",
    ]
    assert predictions(spark, model, texts) == [1, 1, 1]


def test_neutral_words_from_toxic_near_duplicates_are_not_flagged(spark, model):
    assert predictions(spark, model, [NON_TOXIC_TEXT]) == [0]


def test_scores_and_retains_edge_case_rows(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (None, "zorg snorf")])
    scores = values(score_toxicity(docs_df, model), "score")
    assert (
        len(scores) == docs_df.count() and scores[:3] == [0, 0, 0] and scores[-1] <= 1
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert Counter(values(non_toxic_df, "doc_id", "text")) == Counter(
        make_edge_case_rows()
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_predicts_non_toxic_without_training_examples(spark):
    untrained_model = train_toxicity(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert predictions(spark, untrained_model, ["zorg snorf", None]) == [0, 0]


def test_query_predicts_held_out_labels(spark, larger_sample_dir):
    scored_df = queries.toxicity_scores(spark, larger_sample_dir).filter("held_out")
    labels_df = corpus.table(spark, larger_sample_dir, "labels")
    confusion_matrix = Counter(
        values(scored_df.join(labels_df, "doc_id"), "toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] >= confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    )
