"""Compare record linkage and sigma clipping with brute-force reference implementations."""

import random
import statistics
from collections import defaultdict

import pytest

from lakeprep.operators.components import connected_components
from lakeprep.operators.outliers import clip_amounts
from lakeprep.queries.analytics import clip_amount_outliers, link_yearly_records
from tests.support import assert_same_rows, connect_duckdb, data_dir, make_df


def flood_fill(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for start in neighbours:
        if start not in components:
            members, frontier = set(), {start}
            while frontier:
                members |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in neighbours[node]
                } - members
            components |= dict.fromkeys(members, members)
    return components


def reference_sigma_clip(sku: str, amounts: list[float]) -> tuple:
    retained, passes = amounts, 0
    while True:
        mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
        inliers = [amount for amount in retained if abs(amount - mean) <= 3.5 * stddev]
        if len(inliers) == len(retained):
            return (
                sku,
                len(retained),
                len(amounts) - len(retained),
                passes,
                mean,
                min(retained),
                max(retained),
            )
        retained, passes = inliers, passes + 1


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.001")


def test_connected_components_on_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [
        *((node, node + 1) for node in range(150)),
        *zip(shuffled, shuffled[1:]),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(200)),
        (5000, 5000),
    ]
    expected = [
        (node, min(members))
        for node, members in flood_fill(edges).items()
        if node != min(members)
    ]
    components_df = connected_components(
        make_df(spark, "a long, b long", [*edges, *edges[:9], (6000, None)])
    )
    assert_same_rows(components_df, expected)


def test_record_linkage_matches_flood_fill(spark, folder):
    records = (
        connect_duckdb(folder)
        .execute("SELECT ingest_no, id, name FROM yearly_records")
        .fetchall()
    )
    edges = []
    for ingest_no, record_id, name in records:
        keys = (
            ("row", ingest_no),
            ("id", record_id),
            ("name", (name or "").strip(" ").lower()),
        )
        edges += [(keys[0], key) for key in keys if key[1] not in (None, "")]
    expected = []
    for (node_type, ingest_no), members in flood_fill(edges).items():
        if node_type == "row":
            row_ids = [value for node_type, value in members if node_type == "row"]
            expected.append(
                (
                    ingest_no,
                    min(row_ids),
                    len(row_ids),
                    sum(node_type == "id" for node_type, _ in members),
                )
            )
    assert_same_rows(link_yearly_records(spark, folder), expected)


def test_clipping_removes_outliers_masked_by_larger_ones(spark):
    rng = random.Random(4)
    groups = {
        "layers": [rng.gauss(50, 5) for _ in range(300)] + [-90.0, 400.0, 5e4, 1e12],
        "repeats": [10.0] * 200 + [10.01] * 200 + [1e9, 2e9, 3e9],
        "far from zero": [1e9 + rng.randrange(4) for _ in range(100)] + [1e9 + 30],
        "equal": [0.1] * 70,
        "equal in the end": [0.1] * 70 + [3.0],
        "": [-2.0],
    }
    rows = [
        ({"sku": sku, "amount": amount},)
        for sku, amounts in groups.items()
        for amount in amounts
    ]
    invalid_rows = [
        ({"sku": "equal", "amount": x},) for x in (None, float("nan"), float("inf"))
    ]
    events_df = make_df(
        spark,
        "payload struct<sku: string, amount: double>",
        [*rows, *invalid_rows, (None,)],
    )
    assert_same_rows(
        clip_amounts(events_df),
        [reference_sigma_clip(*group) for group in groups.items()],
    )


def test_clip_amount_outliers_matches_reference_implementation(spark, folder):
    groups = connect_duckdb(folder).execute(
        """SELECT payload.sku, list(payload.amount) FROM app_events
        WHERE payload.sku IS NOT NULL AND isfinite(payload.amount) GROUP BY 1"""
    )
    assert_same_rows(
        clip_amount_outliers(spark, folder),
        [reference_sigma_clip(*group) for group in groups.fetchall()],
    )
