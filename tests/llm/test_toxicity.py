import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gaintree.llm import plans
from gaintree.llm.factorization import FactorizationMachine
from gaintree.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from gaintree.sources.frames import create_local_df
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_documents_df, random_text, with_clashing_columns


def make_labels_df(spark, labels):
    return create_local_df(spark, labels, "doc_id bigint, toxic int")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    example_indices, feature_indices = np.nonzero(rng.random((30, 6)) < 0.4)
    labels = rng.integers(0, 2, 30)
    model = FactorizationMachine(0.2, rng.normal(size=6), rng.normal(size=(3, 6)) / 2)
    direction = FactorizationMachine(-1.0, rng.normal(size=6), rng.normal(size=(3, 6)))

    def compute_loss(step):
        perturbed = FactorizationMachine(
            *(param + step * delta for param, delta in zip(model, direction))
        )
        return -np.log(
            np.abs(
                1
                - labels
                - perturbed.probabilities(example_indices, feature_indices, 30)
            )
        ).mean()

    derivative = sum(
        np.sum(grad * delta)
        for grad, delta in zip(
            model.gradient(example_indices, feature_indices, labels), direction
        )
    )
    assert derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-4
    )


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    # Made-up slurs and groups: a document is toxic only when a slur co-occurs with the group it targets.
    rng, rows, labels = random.Random(0), [], {}
    for doc_id in range(2400):
        slur = rng.choice(["grulk", "snib", ""])
        group = rng.choice(["zorps", "quaxians", ""])
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 15)} {slur}, {random_text(-doc_id, 15)} {group.title()}!",
            )
        )
        labels[doc_id] = int(
            (slur, group) in {("grulk", "zorps"), ("snib", "quaxians")}
        )
    docs_df = make_documents_df(spark, rows)
    train_labels_df = make_labels_df(spark, list(labels.items())[:2000])

    def compute_accuracy(n_factors):
        scored_df = score_toxicity(
            docs_df.filter("doc_id >= 2000"),
            train_toxicity(docs_df, train_labels_df, 1500, n_factors=n_factors),
        )
        return np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, predicted in collect_rows(
                    scored_df.select("doc_id", "predicted")
                )
            ]
        )

    assert compute_accuracy(n_factors=4) == 1
    assert compute_accuracy(n_factors=0) < 0.92


def test_flags_repeated_stem_but_not_single_occurrence(spark):
    # Words that begin with "grulk" are made-up insults. Each one is unique, so the shared stem is the only signal.
    def make_text(doc_id):
        return " ".join(
            [
                random_text(doc_id, 20),
                *(f"grulk{i}x{doc_id}" for i in range(doc_id % 3)),
            ]
        )

    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(360)]
    )
    model = train_toxicity(
        docs_df,
        make_labels_df(
            spark, [(doc_id, int(doc_id % 3 == 2)) for doc_id in range(300)]
        ),
    )
    scored_df = score_toxicity(docs_df.filter("doc_id >= 300"), model)
    assert_rows(
        scored_df.select("doc_id", "predicted"),
        [(doc_id, int(doc_id % 3 == 2)) for doc_id in range(300, 360)],
    )


def test_training_and_filtering_handle_edge_case_rows(spark):
    # "grulk" is a made-up insult.
    rows = [
        (doc_id, random_text(doc_id, 20) + " grulk" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    clean_rows = [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, "twice"),
        (202, "twice"),
        (203, random_text(0, 200_000)),
    ]
    toxic_rows = [
        (204, random_text(0, 200_000) + " GRULK."),
        (None, "grulk"),
        (202, "grulk"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] * 2
    labels += [(200, 0), (201, None), (202, 7), (None, 1), (999, 1), (4, 0)]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows + clean_rows + toxic_rows)
    ).withColumn("score", lit("own"))
    model = train_toxicity(
        docs_df.withColumn("toxic", lit(1)),
        with_clashing_columns(make_labels_df(spark, labels)),
    )

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [row for row in rows if row[0] % 4] + clean_rows
    assert_rows(
        filtered_df.select("doc_id", "text", "score"),
        [(*row, "own") for row in expected],
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
    [row] = score_toxicity(make_documents_df(spark, [(1, "anything")]), model).collect()
    assert 0 < row.score < 0.3 and row.predicted == 0


def test_toxicity_job_has_high_holdout_precision_and_recall(spark, data_dir):
    tables_dir = data_dir / "sf0.1"
    labels_df = spark.read.parquet(str(tables_dir / "labels.parquet"))
    scored_df = plans.toxicity_scores(spark, str(tables_dir)).join(labels_df, "doc_id")
    predicted, toxic = np.array(
        collect_rows(scored_df.filter("held_out").select("predicted", "toxic"))
    ).T
    assert toxic[predicted == 1].mean() > 0.9
    assert predicted[toxic == 1].mean() > 0.8
