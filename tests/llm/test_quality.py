import re

import numpy as np
import pytest

from lakeprep.llm.quality import (
    NUM_TERMS,
    QualityModel,
    fit_quality,
    score_quality,
    count_terms,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

LABELS_SCHEMA = "doc_id long, quality int"


def document(seed: int) -> str:
    """Generate prose for even seeds and one of three kinds of low-quality text for odd seeds."""
    words = generate_words(seed, 40 + seed % 200)
    low_quality = [
        " | ".join(words),
        "#$% ".join(words),
        " ".join(sorted(words[:4] * 20)),
    ]
    return low_quality[seed % 3] if seed % 2 else " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, 1 - n % 2) for n in range(200)]
    docs = make_documents_df(
        spark, [*((n, document(n)) for n in range(300)), (0, document(0))]
    )
    return fit_quality(
        docs,
        make_df(spark, LABELS_SCHEMA, [*labels, labels[0], (250, None), (None, 1)]),
    )


def test_held_out_scores_match_similarity_weighted_knn_vote(spark, model):
    texts = [document(n) for n in range(200, 300)] + [
        document(0)[:200] + " " + document(3)[:90]
    ]
    scored_rows = (
        score_quality(make_documents_df(spark, texts), model, neighbours=25)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored_rows[:100]] == [
        n % 2 == 0 for n in range(200, 300)
    ]
    for row in scored_rows:
        vector = np.sqrt(count_terms(row.text.encode())) @ model.projection
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:25]
        expected_score = np.average(
            model.labels[nearest], weights=similarities[nearest]
        )
        assert row.score == pytest.approx(expected_score, abs=1e-4)


def test_scores_edge_cases_and_uses_mean_label_for_empty_text(spark, model):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS), "score")
    scores = [
        row.score for row in score_quality(docs, model).orderBy("doc_id").collect()
    ]
    assert scores[:2] == [0.5, 0.5] and all(0 <= score <= 1 for score in scores)
    assert len(model.labels) == 200
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_vote_includes_ties_with_kth_neighbour(spark):
    # Every text projects onto the first axis, so the cosine similarities are 1, 0.6, 0.6 and 0.28.
    projection = np.tile(np.float32([1, 0]), (NUM_TERMS, 1))
    vectors = np.float32([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.28, 0.96]])
    model = QualityModel(projection, vectors, np.array([0.0, 1.0, 0.0, 1.0]))
    scored_df = score_quality(
        make_documents_df(spark, ["any text"]), model, neighbours=2
    )
    assert scored_df.first().score == pytest.approx(0.6 / 2.2)


def test_filtering_by_score_evaluates_udf_once(spark, model):
    plan = get_physical_plan(
        score_quality(make_documents_df(spark, ["any text"]), model).filter(
            "score > 0.3"
        )
    )
    assert len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == 1


def test_sample_size_limits_training_set(spark):
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(50)])
    docs = make_documents_df(spark, [document(n) for n in range(50)])
    assert fit_quality(docs, labels, sample_size=7).vectors.shape[0] == 7


def test_scores_are_neutral_without_labels(spark):
    docs = make_documents_df(spark, ["some text", None])
    model = fit_quality(docs, make_df(spark, LABELS_SCHEMA, []))
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]
