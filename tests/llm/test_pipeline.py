import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of


def make_sentence(seed: int) -> str:
    return " ".join(generate_words(seed, 150)).capitalize() + "."


def write_tables(spark, base_dir, docs: list[tuple], labels: list[tuple]) -> str:
    make_df(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        f"{base_dir}/documents.parquet"
    )
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{base_dir}/labels.parquet"
    )
    return str(base_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {n: make_sentence(n) for n in range(40)}
    low_quality = {n: " | ".join(generate_words(n, 150)) for n in range(40, 80)}
    exact_dups = {80: clean[0], 81: clean[0]}
    near_dups = {82: clean[1] + " More"}
    texts_by_id = clean | low_quality | exact_dups | near_dups
    rows = [(n, text, "en", "ab"[n % 2], len(text)) for n, text in texts_by_id.items()]
    base_dir = write_tables(
        spark, tmp_path, rows, [(n, int(n < 40)) for n in range(20, 60)]
    )

    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[2]]), "score", "size", "copies"
    )
    stage_counts = []
    for name, stage in corpus_pipeline.STAGES:
        if name == "tokenize":
            assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
            assert docs.filter("score != 'clutter' OR size != 'clutter'").isEmpty()
        stage(spark, docs, base_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
        stage_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    assert stage_counts[:3] == [
        *map(
            Counter,
            ([*clean, *exact_dups, *near_dups, 2], [*clean, *near_dups], [*clean]),
        )
    ]
    assert (
        all(stage_counts[3][n] in ((0, 1) if n % 2 else (1, 2)) for n in clean)
        and stage_counts[4] == stage_counts[3]
    )
    for doc_id, digest in rows_of(docs.select("doc_id", "decoded_sha256")):
        assert digest == hashlib.sha256(texts_by_id[doc_id].encode()).hexdigest()


@pytest.mark.parametrize(
    ("items", "left"), [([], 0), (EDGE_CASE_TEXTS * 2, len(EDGE_CASE_TEXTS) - 1)]
)
def test_pipeline_handles_empty_and_edge_case_inputs(spark, tmp_path, items, left):
    rows = [(n or None, text, None, None, None) for n, text in enumerate(items)]
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [])).count()
        == left
    )
