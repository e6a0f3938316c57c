"""Unnesting flattens any nested feed into typed, joinable tables without losing values."""

import json

import pytest

from lakeprep.operators import unnesting
from lakeprep.operators.discovery import parse_json_objects
from lakeprep.plans import feeds
from tests.support import assert_same_rows, make_df, get_physical_plan, rows_of

TRIPS = [
    {
        "id": 2**53 + 1,
        "cost": 1,
        "route": {"stops": [{"seq": 0, "tags": ["a", None]}, None, {}]},
    },
    {
        "cost": "1.50",
        "none": [],
        "route": {"stops": [{"seq": 1, "tags": [None, True]}]},
    },
    {"cost": 2.5},
    {},
]


def feed(spark, documents, feed_name="trips"):
    lines = [item if isinstance(item, str) else json.dumps(item) for item in documents]
    rows = [(line_id, feed_name, line) for line_id, line in enumerate(lines)]
    return make_df(spark, "line_id bigint, feed string, line string", rows)


def iter_leaf_values(value, path=None, table_path="", positions=()):
    if isinstance(value, dict):
        for key, item in value.items():
            child_path = key if path is None else f"{path}.{key}"
            yield from iter_leaf_values(item, child_path, table_path, positions)
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_leaf_values(
                item, f"{path}[]", f"{path}[]", (*positions, str(index))
            )
    elif value is not None:
        string_value, bool_value = (
            value if isinstance(value, value_type) else None
            for value_type in (str, bool)
        )
        numeric_value = (
            float(value) if string_value is None and bool_value is None else None
        )
        yield table_path, path, ".".join(
            positions
        ), string_value, numeric_value, bool_value


def test_tables_have_typed_columns_and_one_row_per_line_or_array_element(spark, lake):
    # The last two lines are intentionally invalid: truncated JSON and a non-object value.
    lines_df = feed(spark, [*TRIPS, '{"cut": ', "[1]"])
    for _ in range(2):
        output_paths = feeds.unnest_feeds(lines_df, lake.root)
    tables = {
        path.rpartition("/")[2]: spark.read.parquet(path) for path in output_paths
    }

    assert set(tables) == {"main", "none", "route_stops", "route_stops_tags"}
    assert tables["main"].dtypes == [
        ("line_id", "bigint"),
        ("cost_string", "string"),
        ("cost_double", "double"),
        ("id", "bigint"),
    ]
    main_rows = [
        (0, None, 1.0, 2**53 + 1),
        (1, "1.50", None, None),
        (2, None, 2.5, None),
    ]
    assert_same_rows(tables["main"], [*main_rows, (3, None, None, None)])
    assert rows_of(tables["none"]) == []
    assert_same_rows(
        tables["route_stops"], [(0, 0, 0), (0, 1, None), (0, 2, None), (1, 0, 1)]
    )
    stop_tags_df = tables["route_stops"].join(
        tables["route_stops_tags"], ["line_id", "position_1"]
    )
    assert_same_rows(
        stop_tags_df.select("seq", "position_2", "value_string", "value_boolean"),
        [(0, 0, "a", None), (0, 1, None, None), (1, 0, None, None), (1, 1, None, True)],
    )


def test_preserves_values_with_unusual_keys_mixed_types_and_deep_nesting(spark, lake):
    nested_value = "bottom"
    for level in range(14):
        nested_value = [nested_value] if level == 7 else {"d": nested_value}
    documents = [
        {
            "a": 1,
            "A": "2",
            "line_id": "own",
            "": {"": False},
            "a b": 3,
            "a_b": 4,
            "größe": 1e300,
        },
        {
            'it\'s "q" [0] `': "x\n\u0000y",
            "a": {"b": 5},
            "main": [{"position_1": -0.5}],
        },
        {
            "a": [[1, "x"], [], 7, {"b": [True]}, [[None, 8]]],
            "m": [{"k": 1}, {"K": 2}],
            "M": [3],
        },
        {
            "deep": nested_value,
            "a": None,
            "path": "p",
            "feed": "f",
            "positions": 0,
            "1": 2**70,
        },
    ]
    output_paths = feeds.unnest_feeds(
        feed(spark, documents, "../odd feed"), lake.folder("tables")
    )
    expected = [
        ("../odd feed", line_id, *cell)
        for line_id, document in enumerate(documents)
        for cell in iter_leaf_values(document)
    ]
    assert all(path.startswith(lake.folder("tables", "x")) for path in output_paths)
    assert_same_rows(
        feeds.export_cells(spark, output_paths, lake.folder("cells")), expected
    )


def test_feeds_without_json_objects_produce_no_tables(spark, lake):
    for lines_df in (feed(spark, []), feed(spark, ["plain text", " "])):
        assert feeds.unnest_feeds(lines_df, lake.root) == []
    assert feeds.export_cells(spark, [], lake.folder("cells")).isEmpty()


def test_dynamic_keys_over_path_limit_raise_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="over 5 paths"):
        documents_df = parse_json_objects(
            feed(spark, [{f"user{n}": n} for n in range(6)])
        )
        unnesting.plan_tables(documents_df, max_paths=5)


def test_table_extraction_does_not_shuffle(spark):
    lines_df = feed(spark, TRIPS)
    documents_df = parse_json_objects(lines_df)
    for table in unnesting.plan_tables(documents_df):
        assert "Exchange" not in get_physical_plan(
            unnesting.extract_table_rows(documents_df, table)
        )
