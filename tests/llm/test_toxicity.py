"""Test held-out accuracy, and the label model on votes with known ground truth. The insults are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from countyworks.llm import jobs
from countyworks.llm.label_model import fit_label_model
from countyworks.llm.near_copies import add_near_duplicate_weights
from countyworks.llm.terms import build_term_matrix, whole_word_keys
from countyworks.llm.toxicity import TrainingSettings, train_toxicity_model
from tests.llm.made_up import generate_text, with_clashing_columns
from tests.support.compare import tuples

INSULTS = ["idiot", "loser", "scum", "you are pathetic", "zorgling", "blarghead"]


def predict_labels(model, df) -> list[bool]:
    return [row[0] for row in df.select(model.score() >= 0.5).collect()]


def test_precision_and_recall_on_held_out_labels(spark, data_root):
    location = str(data_root / "sf0.1")
    scores_df = jobs.toxicity_scores(spark, location).join(
        jobs.read_corpus_table(spark, location, "labels"), "doc_id"
    )
    held_out = scores_df.where("held_out").toPandas()
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out.toxic.sum()
        and true_positives >= 0.95 * held_out.predicted.sum()
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, small_location
):
    documents_df, labels_df = (
        jobs.read_corpus_table(spark, small_location, name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    models = jobs.toxicity_model(documents_df, labels_df), jobs.toxicity_model(
        documents_df.repartition(3), flipped_df
    )
    assert all(
        a == b
        for a, b in tuples(
            documents_df.select(models[0].score().alias("a"), models[1].score())
        )
    )


def test_weak_supervision_detects_toxicity_and_generalizes_beyond_labeling_functions(
    documents, dice
):
    texts = [
        f"{generate_text(dice, 40)} {' '.join(dice.sample(INSULTS, 3 * (i % 8 == 0)))}"
        for i in range(800)
    ]
    model = train_toxicity_model(documents(texts))
    scores = [
        row[0]
        for row in documents([generate_text(dice, 40), "zorgling blarghead"])
        .select(model.score())
        .collect()
    ]
    assert scores[0] < 0.01 and scores[1] > 5 * scores[0]
    assert predict_labels(model, documents(texts)) == [i % 8 == 0 for i in range(800)]


def test_handles_edge_case_inputs_and_toxicity_at_end_of_long_text(
    spark, documents, odd_rows, dice
):
    rows = [
        (i, generate_text(dice, 40) + " zorgling blarghead" * (i % 8 == 0))
        for i in range(400)
    ]
    valid_labels = [(i, int(i % 8 == 0)) for i in range(300)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (5000, 1), (1000, 0)]
    labels_df = spark.createDataFrame(
        valid_labels + edge_case_labels, "doc_id bigint, toxic int"
    )
    input_dfs = map(with_clashing_columns, (documents(rows + odd_rows), labels_df))
    model = train_toxicity_model(
        *input_dfs, TrainingSettings(max_labelled=200, max_examples=300)
    )
    assert not any(predict_labels(model, documents(odd_rows)))
    assert predict_labels(
        model, documents([generate_text(dice, 20_000) + " Zorgling, BLARGHEAD!"])
    ) == [True]


def generate_gibberish(rng, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(n_words)
    )


@pytest.mark.parametrize("has_labels", [True, False])
def test_near_duplicates_of_long_toxic_text_do_not_dominate_training(
    spark, documents, dice, has_labels
):
    toxic_text = f"{generate_gibberish(dice, 1500)} connard"
    texts = [
        f"{generate_text(dice, 40)} {' '.join(dice.sample(INSULTS, 3 * (i % 8 == 0)))}"
        for i in range(800)
    ]
    df = documents(
        texts + [f"{toxic_text} {generate_text(dice, 30)}" for _ in range(400)]
    )
    expected = [i % 8 == 0 for i in range(800)] + [True] * 400
    labels_df = spark.createDataFrame(
        list(enumerate(map(int, expected))), "doc_id bigint, toxic int"
    )
    assert (
        predict_labels(
            train_toxicity_model(
                df, labels_df.where("doc_id % 5 > 0") if has_labels else None
            ),
            df,
        )
        == expected
    )


def test_near_duplicate_weights_sum_to_one_per_label(spark, dice):
    text = generate_text(dice, 300)
    rows = [(f"{text} {generate_text(dice, 9)}", float(i % 2)) for i in range(40)]
    rows += [
        (unique_text, 0.25)
        for unique_text in (
            "",
            "one",
            "two words",
            *(generate_text(dice, 30) for _ in range(20)),
        )
    ]
    weighted_df = add_near_duplicate_weights(
        spark.createDataFrame(rows, "text string, label double")
    )
    assert weighted_df.count() == len(rows)
    assert dict(tuples(weighted_df.groupBy("label").sum("weight"))) == pytest.approx(
        {0: 1, 0.25: 23, 1: 1}, abs=1e-4
    )


def test_term_selection_covers_every_positive_example(spark, dice):
    passages = [generate_gibberish(dice, 50) for _ in range(6)]
    rows = [
        (f"{passage} {i}", 1.0)
        for n_copies, passage in enumerate(passages, 2)
        for i in range(n_copies)
    ]
    rows += [(f"{generate_text(dice, 20)} {i % 8}", 0.0) for i in range(80)]
    seed_keys = whole_word_keys("idiot")
    sample_df = spark.createDataFrame(rows, "text string, label double").withColumn(
        "weight", lit(1.0)
    )
    matrix = build_term_matrix(sample_df, seed_keys, 2, 0.8)
    covered_indices = {
        doc_index
        for term in range(len(matrix.terms))
        for doc_index in matrix.holders(term)
    }
    assert (
        covered_indices == set(np.flatnonzero(matrix.labels))
        and seed_keys[0] in matrix.terms.keys
    )


@pytest.mark.parametrize("texts", [[], [None], ["calm words"] * 3])
def test_predicts_non_toxic_when_corpus_has_no_toxic_examples(documents, texts):
    assert predict_labels(
        train_toxicity_model(documents(texts)), documents(["calm words", ""])
    ) == [False, False]


def test_label_model_recovers_accuracies_and_correlations():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.9, 0.8, 0.8, 0.7, 0.6], [0.01, 0.02, 0.01, 0.05, 0.2]
    )
    votes = (rng.random(rates.shape) < rates).astype(np.uint8)[:, [0, 1, 2, 3, 4, 4, 4]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.zeros((2, len(counts))))
    assert model.accuracies == pytest.approx(
        y_true @ votes.astype(float) / votes.sum(axis=0), abs=0.02
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]]))[0] < 0.05
    assert ((model.posterior(votes) >= 0.5) == y_true).mean() > (
        (votes.sum(axis=1) >= 4) == y_true
    ).mean() + 0.03
