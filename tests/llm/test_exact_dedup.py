from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from lakeprep.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of

ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, "one", "One ", "One", EDGE_CASE_TEXTS[-1], "abc", "xyz"]
    ),
    (10, "abc"),
    (None, "abc"),
    (None, "alone"),
    (100, "odd"),
    *((100 + n, "hot") for n in range(300)),
]


def colliding(text):
    return length(text) % 2


def ids_by_text() -> dict:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    return groups


@pytest.mark.parametrize(
    ("keep", "pick", "fingerprint"),
    [("smallest", min, content_hash), ("largest", max, colliding)],
)
def test_groups_identical_texts_regardless_of_hash_collisions(
    spark, keep, pick, fingerprint
):
    groups, expected = ids_by_text(), []
    for doc_id, text in ROWS:
        ids = groups[text or ""]
        keep_id = pick(
            (candidate_id for candidate_id in ids if candidate_id is not None),
            default=None,
        )
        expected.append((doc_id, text, keep_id, len(ids), doc_id == keep_id))
    assert_same_rows(
        mark_exact_duplicates(
            make_documents_df(spark, ROWS), keep, fingerprint=fingerprint
        ),
        expected,
    )


@pytest.mark.parametrize("fingerprint", [content_hash, colliding])
def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark, fingerprint):
    docs = with_conflicting_columns(make_documents_df(spark, ROWS), "kept")
    deduplicated = drop_exact_duplicates(docs, fingerprint=fingerprint)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        (min((doc_id for doc_id in ids if doc_id is not None), default=None), text)
        for text, ids in ids_by_text().items()
    ]
    assert_same_rows(
        [(row[0], row[1] or "") for row in rows_of(deduplicated)], expected
    )
    assert "Python" not in get_physical_plan(deduplicated)


def test_overwrites_output_columns_and_preserves_other_conflicting_columns(spark):
    marked = mark_exact_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, ["a", "a"]), "kept", "Keep_ID"
        )
    )
    assert_same_rows(
        marked.select("doc_id", "hash", "keep_id", "kept"),
        [(0, "clutter", 0, True), (1, "clutter", 0, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
