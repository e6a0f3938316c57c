"""Tests for parsing JSON lines and arrays into rows. Malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit, variant_get

from lakeprep.functions import versions
from lakeprep.functions.columns import parse_double, to_safe_folder_name
from lakeprep.functions.schemas import as_schema, conform_to_schema, widen_type
from lakeprep.operators.arrays import find_rejected_bodies, split_arrays
from lakeprep.operators.discovery import parse_json_objects
from lakeprep.operators.parsing import infer_load_schema, infer_schema, parse_lines
from lakeprep.operators.quality import with_rejection_reason
from lakeprep.sources.array_files import read_json_array
from tests.odd_tables import NON_OBJECT_LINES
from tests.support import assert_same_rows, make_df, lines, rows_of


def test_schema_is_the_union_of_all_lines(spark):
    records = [{"n": 1, "mixed": 1}] * 50 + [
        {"n": 1.5, "mixed": "x", "rare": {"flag": True}, "void": None}
    ]
    expected = "struct<mixed:variant,n:double,rare:struct<flag:boolean>,void:string>"
    assert infer_schema(lines(spark, *records)).simpleString() == expected


def test_integer_mixed_with_whole_number_float_infers_double(spark):
    assert (
        infer_schema(lines(spark, {"n": 1}, {"n": 2.0})).simpleString()
        == "struct<n:double>"
    )


def test_load_schema_leaves_unknown_types_unresolved(spark):
    lines_df = lines(
        spark,
        {"void": None, "list": [], "only": {"x": None}, "some": {"x": None, "y": 1}},
    )
    expected = "struct<list:array<void>,only:struct<x:void>,some:struct<y:bigint>>"
    assert infer_load_schema(lines_df).simpleString() == expected


def test_non_object_lines_populate_only_corrupt_record(spark):
    corrupt_lines = [text for text in NON_OBJECT_LINES if text.strip()] + [
        '{"source": "a"}}',
        '{"source": "a"}{}',
        '""',
    ]
    parsed_df = parse_lines(
        lines(spark, {"source": "api"}, " {} ", "", " \t", *corrupt_lines)
    )
    assert parsed_df.columns == ["source", "_corrupt_record"]
    assert_same_rows(
        parsed_df,
        [("api", None), (None, None), *((None, text) for text in corrupt_lines)],
    )


def test_schema_mismatch_rescues_value_and_preserves_other_fields(spark):
    parsed_df = parse_lines(
        lines(spark, {"n": 1, "s": "a"}, {"n": "one", "s": "b"}), "n bigint, s string"
    )
    rescued = [{"path": "n", "value": '"one"'}]
    assert_same_rows(parsed_df, [(1, "a", None, None), (None, "b", rescued, None)])


def test_colliding_field_names_preserve_all_values(spark):
    records = (
        {"source": "a"},
        {"Source": "b"},
        {"origin": "c", "_corrupt_record": "d", "x.`y": {"k": 1, "K": 2}},
    )
    parsed_df = parse_lines(lines(spark, *records).withColumn("origin", lit("file")))
    assert (
        len({name.lower() for name in parsed_df.columns}) == len(parsed_df.columns) == 7
    )
    assert_same_rows(
        parsed_df.select("source", "origin", "_corrupt_record"),
        [("a", "file", None), *[(None, "file", None)] * 2],
    )
    values = {value for row in rows_of(parsed_df) for value in row}
    assert {"a", "b", "c", "d"} <= values
    assert [
        sorted(n for _, n in value) for value in values if isinstance(value, tuple)
    ] == [[1, 2]]


def test_split_arrays_adds_positional_id_only_when_key_is_absent(spark):
    records = [
        {"a": "x\n", "b": {"c": [1]}},
        {"_ingest_id": None},
        {"_ingest_id": "own"},
        {},
    ]
    actual = rows_of(
        split_arrays(
            make_df(spark, "body string", [json.dumps(records, indent=1)]), 'p"-'
        )
    )
    expected = [
        {"_ingest_id": f'p"-{position:05d}'} | record
        for position, record in enumerate(records)
    ]
    assert [(position, json.loads(line)) for position, line in actual] == list(
        enumerate(expected)
    )
    assert not any("\n" in line for _, line in actual)


def test_positions_over_five_digits_are_not_truncated(spark):
    last_row_df = split_arrays(
        make_df(spark, "body string", [json.dumps([{}] * 100_001)])
    ).filter("position = 100000")
    assert rows_of(last_row_df.select("line")) == [('{"_ingest_id":"nasa-100000"}',)]


def test_rejected_bodies_are_reported_with_a_reason(spark):
    reason_by_body = {
        " ": "empty",
        '[{"id": 1}, {"id"': "malformed",
        "try again": "malformed",
        '{"error": true}': "not_an_array",
        '[{"id": 1}, 2]': "not_all_objects",
        '[{"id": 1}, null]': "not_all_objects",
    }
    bodies_df = make_df(spark, "body string", [*reason_by_body, "[]"])
    assert_same_rows(find_rejected_bodies(bodies_df), list(reason_by_body.items()))
    assert split_arrays(bodies_df).isEmpty()


def test_array_positions_restart_for_each_file(spark, tmp_path):
    (tmp_path / "more").mkdir()
    (tmp_path / "a.json").write_text(json.dumps([{"id": "a"}, {"id": "b"}], indent=2))
    (tmp_path / "more" / "b.json").write_text('[{"id": "c"}]')
    df = read_json_array(spark, str(tmp_path)).select("id", "_ingest_id")
    assert_same_rows(
        df, [("a", "nasa-00000"), ("b", "nasa-00001"), ("c", "nasa-00000")]
    )


@pytest.mark.parametrize(
    ("stored", "incoming", "widened", "readable"),
    [
        ("a bigint", "b string", "a bigint, b string", True),
        (
            "p struct<x: bigint>",
            "p struct<y: double>",
            "p struct<x: bigint, y: double>",
            True,
        ),
        ("a string", "a double", "a variant", True),
        ("a bigint", "a double", "a double", False),
        (
            "p array<struct<x: double>>",
            "p array<struct<x: string>>",
            "p array<struct<x: variant>>",
            False,
        ),
        ("p struct<x: bigint>", "p boolean", "p variant", False),
    ],
)
def test_type_widening(spark, stored, incoming, widened, readable):
    result = widen_type(as_schema(stored), as_schema(incoming))
    assert result == as_schema(widened)
    evolved_schema = versions.evolve_schema(as_schema(stored), result)
    assert versions.has_versions(evolved_schema) != readable
    assert versions.to_read_schema(evolved_schema, exact=True) == result


def test_duplicate_keys_use_last_value_at_any_depth(spark):
    prefix = '{"event_id":"e","timestamp":"2025-01-01",'
    lines_df = lines(
        spark,
        prefix + '"source":"api","source":"web"}',
        prefix + '"payload":{"amount":"n/a","amount":2,"list":[{"x":1,"x":2}]}}',
        prefix + '"payload":{"amount":1},"payload":{"amount":3}}',
    )
    parsed_df = parse_lines(lines_df).filter("_corrupt_record IS NULL")
    values = rows_of(parsed_df.select("source", "payload.amount", "payload.list.x"))
    assert values == [("web", None, None), (None, 2, (2,)), (None, 3, None)]
    assert rows_of(with_rejection_reason(lines_df).select("reason")) == [(None,)] * 3
    sources_df = parse_json_objects(lines_df).select(
        variant_get("document", "$.source", "string")
    )
    assert rows_of(sources_df) == [("web",), (None,), (None,)]


def test_trailing_content_after_json_value_is_malformed(spark):
    suffixes = [
        ',"source":"api"',
        ",{}",
        "}",
        "]",
        ",null]",
        '}},"members":{"value":{}',
        " x",
        ",",
    ]
    lines_df = lines(
        spark,
        *('{"event_id":"b","timestamp":"2025-01-01"}' + suffix for suffix in suffixes),
    )
    assert parse_lines(lines_df).filter("_corrupt_record IS NULL").isEmpty()
    assert rows_of(with_rejection_reason(lines_df).select("reason").distinct()) == [
        ("malformed",)
    ]
    assert parse_json_objects(lines_df).isEmpty()
    bodies_df = make_df(
        spark, "body string", ['[{"id":3}]' + suffix for suffix in suffixes]
    )
    assert split_arrays(bodies_df).isEmpty()
    assert rows_of(find_rejected_bodies(bodies_df).select("reason").distinct()) == [
        ("malformed",)
    ]


def test_conform_to_schema_adds_fields_casts_and_preserves_null_structs(spark):
    schema = "p struct<x: bigint>, q struct<x: bigint>, r string"
    df = make_df(spark, schema, [({"x": 1}, {"x": 2}, '{"x": 3}'), (None, None, None)])
    conformed_df = conform_to_schema(
        df, "p struct<x: string, y: int>, q string, r struct<x: bigint>, s date"
    )
    assert_same_rows(
        conformed_df, [({"x": "1", "y": None}, '{"x":2}', None, None), (None,) * 4]
    )


def test_parse_double_reads_decimals_from_mixed_type_column(spark):
    amounts = [
        12.5,
        7,
        -3,
        123456789.5,
        0.00001,
        "12.50",
        "-3",
        "n/a",
        "1e3",
        " 4",
        True,
    ]
    parsed_df = parse_lines(lines(spark, *({"amount": amount} for amount in amounts)))
    actual = [
        number for (number,) in rows_of(parsed_df.select(parse_double(col("amount"))))
    ]
    assert actual == [
        12.5,
        7,
        -3,
        123456789.5,
        0.00001,
        12.5,
        -3,
        None,
        None,
        None,
        None,
    ]


def test_folder_names_are_short_safe_and_unique(spark):
    raw_names = [
        "plain_name",
        "Plain_Name",
        "",
        "..",
        "_hidden",
        "a/b",
        "a_b",
        "ü",
        "ö",
        "x" * 500,
        "x" * 501,
    ]
    safe_names = [
        name
        for (name,) in rows_of(
            make_df(spark, "t string", raw_names).select(to_safe_folder_name(col("t")))
        )
    ]
    assert safe_names[0] == "plain_name"
    assert len({name.lower() for name in safe_names}) == len(raw_names)
    assert all(
        name.isascii() and name[0].isalnum() and "/" not in name and len(name) < 128
        for name in safe_names
    )
