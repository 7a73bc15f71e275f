import numpy as np
import pytest

from obsflow.llm.boosting import fit_forest
from obsflow.llm.quality_classifier import quality_score, train_quality_classifier
from tests.llm.corpus import (
    make_documents_df,
    generate_labelled_rows,
    labels,
    edge_case_rows,
)
from tests.support import to_tuples


def reference_predict_proba(forest, sample):
    margin = forest.prior
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if sample[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_forest_learns_feature_interaction_and_matches_reference_predictions():
    samples = np.random.default_rng(1).random((3000, 4))
    y_true = ((samples[:, 0] > 0.4) ^ (samples[:, 2] > 0.7)).astype(int)
    forest = fit_forest(samples[:2000], y_true[:2000], trees=30, depth=3)
    scores = forest.probabilities(samples[2000:])
    assert ((scores > 0.5) == y_true[2000:]).mean() > 0.97
    assert scores[:50] == pytest.approx(
        [reference_predict_proba(forest, row) for row in samples[2000:2050]]
    )


def test_feature_subsampling_is_robust_to_one_misleading_feature():
    y_true = np.arange(400) % 2
    samples = y_true[:, None] + np.random.default_rng(2).random((400, 8)) / 2
    misleading_samples = np.eye(8) * 1.25
    full_forest = fit_forest(samples, y_true, trees=60, depth=2)
    subsampled_forest = fit_forest(
        samples, y_true, trees=60, depth=2, feature_share=0.25
    )
    assert full_forest.probabilities(misleading_samples).max() > 0.9
    assert subsampled_forest.probabilities(misleading_samples).max() < 0.3
    assert ((subsampled_forest.probabilities(samples) > 0.5) == y_true).all()


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    rows = list(generate_labelled_rows(400))
    docs_df = make_documents_df(spark, [row[:2] for row in rows] + edge_case_rows())
    dirty_labels = [
        (None, 1),
        (3, None),
        (5, 7),
        (77_777, 0),
        (1, 1),
        (907, 1),
        (900, 0),
    ]
    labels_df = labels(
        spark, [(doc_id, label) for doc_id, _, label in rows[:300]] + dirty_labels
    )
    forest = train_quality_classifier(docs_df, labels_df, max_samples=200)
    scores = to_tuples(docs_df.select("doc_id", quality_score(forest)))
    assert len(scores) == 400 + len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores = dict(scores)
    assert [int(scores[doc_id] > 0.5) for doc_id, *_ in rows[300:]] == [
        r[2] for r in rows[300:]
    ]
    assert scores[900] == scores[901]


@pytest.mark.parametrize("rows", [[], [(1, "Some text")]])
def test_scores_default_to_half_without_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    forest = train_quality_classifier(docs_df, labels(spark, []))
    assert to_tuples(docs_df.select(quality_score(forest))) == [(0.5,)] * len(rows)
