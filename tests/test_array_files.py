"""Tests that reading JSON array files by byte range matches parsing each body in full.

The malformed files are synthetic.
"""

import gzip
import json
import random

import pytest
from pyspark.sql.functions import (
    Column,
    col,
    count_distinct,
    format_string,
    regexp_extract,
    spark_partition_id,
)

from lakeprep.operators.arrays import find_rejected_bodies, split_arrays
from lakeprep.sources import array_files
from lakeprep.sources.array_files import scan_arrays
from tests.support import assert_same_rows, make_df, rows_of

EDGE_CASE_STRINGS = ['"', "\\", "}", "},{", "]", "[", ",", '\\"}', "é😀", "\n", " "]


def random_array(seed: int, length: int) -> str:
    rng = random.Random(seed)

    def random_object(depth: int) -> dict:
        text = "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(12)))
        children = [
            random_object(depth - 1) for _ in range(rng.randrange(4) if depth else 0)
        ]
        return rng.choice(
            [{}, {text: text}, {"_ingest_id": None}, {"a": children, "b": {}}]
        )

    items = [random_object(3) for _ in range(length)]
    return json.dumps(
        items, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def file_number() -> Column:
    return regexp_extract("file", r"(\d+)\.json", 1).cast("int")


@pytest.mark.parametrize("range_bytes", [200, array_files.RANGE_BYTES])
def test_range_scan_matches_full_body_parsing(spark, tmp_path, range_bytes):
    long_body = random_array(0, 12)
    bodies = [random_array(seed, seed) for seed in range(12)] + [
        " [ ] \n",
        " " * 500 + long_body,
    ]
    bodies += [
        long_body[:-1],
        long_body + "}",
        long_body + "]",
        long_body + long_body,
        long_body + ",{}",
        long_body[:-1] + ",]",
    ]
    bodies += [
        "[," + long_body[1:],
        "[{},,{}]",
        long_body[:-1] + ",2,{}]",
        '["' + long_body[1:],
        "}",
        " ",
        "text",
    ]
    bodies += [json.dumps({"error": json.loads(long_body)}), "[{} {}]", "[{}},[{}]"]
    for index, body in enumerate(bodies):
        (tmp_path / f"{index}.json").write_text(body, encoding="utf-8")

    objects_df, rejected_df = scan_arrays(spark, str(tmp_path), "p-", range_bytes)
    bodies_df = make_df(spark, "number int, body string", list(enumerate(bodies)))
    assert_same_rows(
        objects_df.select(file_number(), "position", "line"),
        split_arrays(bodies_df, "p-"),
    )
    assert_same_rows(
        rejected_df.select(file_number()),
        find_rejected_bodies(bodies_df).select("number"),
    )


def test_large_file_is_split_across_tasks_and_gzip_file_uses_one_task(
    spark, tmp_path, monkeypatch
):
    body = json.dumps([{"n": n, "text": '},{"'} for n in range(60_000)]).encode()
    (tmp_path / "1.json").write_bytes(body)
    (tmp_path / "2.json.gz").write_bytes(gzip.compress(body))
    task_counts = []
    original_with_states = array_files._with_states

    def spy_with_states(summaries_df):
        file_partitions_df = summaries_df.select(
            file_number().alias("n"), spark_partition_id()
        ).distinct()
        task_counts.extend(sorted(rows_of(file_partitions_df.groupBy("n").count())))
        return original_with_states(summaries_df)

    monkeypatch.setattr(array_files, "_with_states", spy_with_states)
    objects_df, _ = scan_arrays(spark, str(tmp_path), range_bytes=len(body) // 4)
    expected = format_string(
        r'{"_ingest_id":"nasa-%05d","n":%d,"text":"},{\""}', "position", "position"
    )
    matches_by_file = objects_df.filter(col("line") == expected).groupBy("file")
    assert (
        rows_of(matches_by_file.agg(count_distinct("position")).drop("file"))
        == [(60_000,)] * 2
    )
    assert objects_df.count() == 120_000
    assert task_counts[0][1] >= 4 and task_counts[1] == (2, 1)
