"""Exact hard negative mining: find rows with a different label that score just below a positive.

The index is a two-tier ``gnat`` tree. The top tier is fitted on a bounded sample, updated with the
distance ranges of all rows, and broadcast. Each of its leaves is a *cell* of rows, stored in shards
of bounded size. A task that searches a shard builds the lower tier over it locally.

A search first probes one shard of the anchor's own cell and uses the hits to raise the lower bound
of each score range. The anchor is then routed only to cells that the top tier can't prune for the
tightened ranges, so on clustered vectors it visits a small fraction of the shards. Each shard is
queried in bounded batches of anchors. The result doesn't depend on the sample or the size settings.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    row_number,
    struct,
    transform,
    xxhash64,
)

from lakeprep.functions.columns import column
from lakeprep.llm import gnat, shards
from lakeprep.llm.batches import (
    broadcast_with_class,
    slice_batches,
    with_computed_columns,
)
from lakeprep.llm.vectors import (
    MAX_SCORE,
    MIN_SCORE,
    NO_SCORE,
    to_padded_matrix,
    check_score_overflow,
    exact_products,
    is_valid_vector,
    profile_vectors,
)
from lakeprep.sources.scratch import materialize

# ``version`` distinguishes anchors that share an id. ``slot`` indexes an anchor's score ranges.
_ANCHOR_KEYS = ["id", "version"]
_HIT_COLUMNS = ["id", "version", "slot", "found", "score"]


@dataclass(frozen=True)
class IndexConfig:
    """Index size settings. The top tier holds at most about twice ``sample_size`` vectors."""

    sample_size: int = 16_384
    shard_rows: int = 4096
    degree: int = 16
    leaf_rows: int = 128
    block_anchors: int = 8192


@dataclass(frozen=True)
class Index:
    """The broadcast ``top`` tier, all ``rows`` with their cell and part, and ``parts`` per cell."""

    top: Broadcast
    rows: DataFrame
    cells: DataFrame
    shape: IndexConfig


def mine_hard_negatives(
    corpus: DataFrame,
    anchors: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "vector",
    shape: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ranks and scores.

    Vectors are integer-valued (see ``vectors``), and a row's score is its inner product with the
    anchor. An anchor's positives are the top-scoring other rows with the same label. For each
    positive, the negatives are the top-scoring rows with a different label that fall within the
    inclusive ``percent`` range of its score. Ties go to the smaller id. If fewer rows qualify than
    requested, all are returned. By default, a positive that scores below zero gets no negatives.

    Rows are skipped if their id, label or vector is null, or a component is null or non-finite.
    Identical rows are deduplicated. Distinct rows that share an id are kept separate, but are never
    each other's positives or negatives. Other columns are ignored, and empty input produces no
    triplets. An error is raised if a returned score overflows 64 bits.
    """
    input_cols = (id_col, label_col, vector_col)
    index = build_index(_select_valid_vectors(corpus, *input_cols), shape)
    queries_df = _select_valid_vectors(anchors, *input_cols).withColumn(
        "version", xxhash64("label", "vector")
    )
    queries_df = materialize(queries_df, "anchors")

    full_range = _make_score_range(lit(0), lit(MIN_SCORE), lit(MAX_SCORE))
    pos_df = search(
        index,
        queries_df.withColumn("windows", array(full_range)),
        num_positives,
        same_label=True,
    )
    pos_df = pos_df.select(*_ANCHOR_KEYS, "rank", "found", "score")
    pos_df = materialize(
        pos_df.toDF(*_ANCHOR_KEYS, "slot", "positive_id", "positive_score"), "positives"
    )

    low, high = (
        col("positive_score").cast("decimal(20)") * pct / 100 for pct in percent
    )
    low = greatest(ceil(low), lit(MIN_SCORE))
    high = least(floor(high), lit(MAX_SCORE))
    ranges = collect_list(_make_score_range(col("slot"), low, high)).alias("windows")
    neg_queries_df = queries_df.join(
        pos_df.filter(low <= high).groupBy(_ANCHOR_KEYS).agg(ranges), _ANCHOR_KEYS
    )
    neg_df = search(
        index, materialize(neg_queries_df, "windows"), num_negatives, same_label=False
    )
    return neg_df.join(pos_df, [*_ANCHOR_KEYS, "slot"]).select(
        col("id").alias("anchor_id"),
        "positive_id",
        "rank",
        col("found").alias("negative_id"),
        check_score_overflow(col("positive_score")).alias("positive_score"),
        check_score_overflow(col("score")).alias("negative_score"),
    )


def build_index(df: DataFrame, shape: IndexConfig = IndexConfig()) -> Index:
    """Build an index over distinct rows of ``id``, ``label`` (string) and ``vector``."""
    df = materialize(df, "vectors")
    num_rows, radius, sample = profile_vectors(df, shape.sample_size)
    # A cell fitted on fewer samples than the branching factor would be uninformative.
    samples_per_cell = max(
        shape.degree, len(sample) * shape.shard_rows // max(num_rows, 1)
    )
    top_tree, _ = gnat.build(sample, shape.degree, samples_per_cell, radius)

    top_tree = broadcast_with_class(
        df.sparkSession, _recompute_distance_ranges(top_tree, df)
    )
    assigned_df = materialize(_with_cell(df, top_tree, lifted=True), "cells")
    num_shards = ceil(count("*") / shape.shard_rows).alias("parts")
    cells_df = materialize(assigned_df.groupBy("cell").agg(num_shards), "parts")
    return Index(
        top_tree,
        shards.with_part(assigned_df, cells_df, xxhash64("vector", "id")),
        cells_df,
        shape,
    )


def search(index: Index, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Return the top ``k`` same-label or different-label rows per score range in ``windows``.

    Each hit has the query's id and version, the range's ``slot``, and the matched row's ``rank``,
    id (``found``) and ``score``.
    """
    assigned_df = _with_cell(queries, index.top, lifted=False)
    assigned_df = materialize(
        shards.with_part(assigned_df, index.cells, xxhash64(*_ANCHOR_KEYS)), "homes"
    )
    initial_hits_df = materialize(
        _search_shards(index, assigned_df, k, same_label), "first-hits"
    )

    hit_stats = initial_hits_df.groupBy(*_ANCHOR_KEYS, "slot")
    hit_stats = hit_stats.agg(F.min("score").alias("score"), count("*").alias("n"))
    lower_bounds = map_from_entries(collect_list(struct("slot", "score"))).alias(
        "floors"
    )
    lower_bounds = (
        hit_stats.filter(col("n") == k).groupBy(_ANCHOR_KEYS).agg(lower_bounds)
    )
    ranges = transform(
        "windows",
        lambda r: r.withField("low", greatest(r["low"], col("floors")[r["slot"]])),
    )
    narrowed_df = (
        assigned_df.join(lower_bounds, _ANCHOR_KEYS, "left")
        .withColumn("windows", ranges)
        .drop("floors")
    )
    other_hits_df = _search_shards(index, route(index, narrowed_df), k, same_label)

    window = Window.partitionBy(*_ANCHOR_KEYS, "slot").orderBy(desc("score"), "found")
    ranked_df = initial_hits_df.union(other_hits_df).withColumn(
        "rank", row_number().over(window)
    )
    return ranked_df.filter(col("rank") <= k)


def route(index: Index, queries: DataFrame) -> DataFrame:
    """Route each query to every shard, except its own, that may match one of its score ranges."""
    top_tree = index.top

    def add_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            query_indices, _, ranges = _build_range_queries(batch)
            cells = [[] for _ in range(len(batch))]
            for cell, range_indices in top_tree.value.walk(ranges):
                for query_idx in np.unique(query_indices[range_indices]).tolist():
                    cells[query_idx].append(cell)
            yield batch.append_column("reached", pa.array(cells, pa.list_(pa.int64())))

    queries = queries.select(
        *_ANCHOR_KEYS, *shards.SHARD_KEYS, "label", "windows", "vector"
    )
    schema = queries.withColumn("reached", lit(None).cast("array<long>")).schema
    return shards.route_to_other_shards(
        queries.mapInArrow(add_candidate_cells, schema), index.cells
    )


def search_shard(
    shard: pa.Table, queries: pa.Table, k: int, same_label: bool, shape: IndexConfig
) -> tuple[pa.Table, int]:
    """Return a shard's top ``k`` hits per range and the number of exact inner products computed."""
    if not len(shard) or not len(queries):
        return pa.table([np.zeros(0, np.int64)] * len(_HIT_COLUMNS), _HIT_COLUMNS), 0
    shard, queries = shard.sort_by("id"), queries.combine_chunks()
    ids = shard["id"].to_numpy()
    vectors = to_padded_matrix(shard["vector"])
    tree, leaves = gnat.build(vectors, shape.degree, shape.leaf_rows)
    query_indices, slots, ranges = _build_range_queries(queries)
    unique_labels = shard["label"].unique()
    labels, query_labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (shard, queries)
    )
    query_ids = queries["id"].to_numpy()[query_indices]
    query_labels = query_labels[query_indices]

    top_ids = np.zeros((len(query_indices), k), np.int64)
    top_scores = np.full((len(query_indices), k), NO_SCORE)
    num_products = 0
    for leaf, active in tree.walk(ranges):
        for start in range(0, len(leaves[leaf]), shape.leaf_rows):
            members = leaves[leaf][start : start + shape.leaf_rows]
            scores = exact_products(ranges.vectors[active], vectors[members])
            num_products += scores.size
            is_match = (scores >= ranges.low[active, None]) & (
                scores <= ranges.high[active, None]
            )
            is_match &= (query_labels[active, None] == labels[members]) == same_label
            is_match &= query_ids[active, None] != ids[members]
            has_match = is_match.any(axis=1)
            rows, scores = active[has_match], np.where(
                is_match[has_match], scores[has_match], NO_SCORE
            )
            candidate_ids = np.hstack(
                [top_ids[rows], np.broadcast_to(ids[members], scores.shape)]
            )
            scores = np.hstack([top_scores[rows], scores])
            order = np.lexsort((candidate_ids, -scores))[:, :k]
            top_ids[rows], top_scores[rows] = (
                np.take_along_axis(x, order, 1) for x in (candidate_ids, scores)
            )
            ranges.low[rows] = np.maximum(ranges.low[rows], top_scores[rows, -1])

    row, rank = np.nonzero(top_scores > NO_SCORE)
    versions = queries["version"].to_numpy()[query_indices]
    hits = [
        query_ids[row],
        versions[row],
        slots[row],
        top_ids[row, rank],
        top_scores[row, rank],
    ]
    return pa.table(hits, _HIT_COLUMNS), num_products


def _search_shards(
    index: Index, routed_queries: DataFrame, k: int, same_label: bool
) -> DataFrame:
    config = index.shape
    schema = ", ".join(f"{name} long" for name in _HIT_COLUMNS)

    def find_hits(shard: pa.Table, queries: pa.Table) -> pa.Table:
        return search_shard(shard, queries, k, same_label, config)[0]

    return shards.query_shards(
        index.rows, routed_queries, config.block_anchors, find_hits, schema
    )


def _recompute_distance_ranges(
    sample_tree: gnat.GnatTree, df: DataFrame
) -> gnat.GnatTree:
    """Return a copy of the tree with distance ranges computed from all rows, not the sample."""
    top_tree = broadcast_with_class(df.sparkSession, sample_tree)

    def compute_partition_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree, ranges = top_tree.value, {}
        for batch in batches:
            for node_id, _, distances in tree.descend(
                tree.lift(to_padded_matrix(batch["vector"]))
            ):
                min_dist, max_dist = gnat.compute_distance_ranges(distances)
                prev = ranges.get(node_id, (min_dist, max_dist))
                ranges[node_id] = np.minimum(min_dist, prev[0]), np.maximum(
                    max_dist, prev[1]
                )
        for node_id, (min_dist, max_dist) in ranges.items():
            columns = [
                np.full(min_dist.size, node_id),
                np.arange(min_dist.size),
                min_dist.flat,
                max_dist.flat,
            ]
            yield pa.record_batch(
                list(map(np.array, columns)), ["node", "entry", "least", "most"]
            )

    schema = "node long, entry long, least double, most double"
    partial_df = df.select("vector").mapInArrow(compute_partition_ranges, schema)
    merged = (
        partial_df.groupBy("node", "entry").agg(F.min("least"), F.max("most")).toArrow()
    )
    nodes = [
        replace(
            node,
            least=np.full_like(node.least, np.inf),
            most=np.full_like(node.most, -np.inf),
        )
        for node in sample_tree.nodes
    ]
    for node_id, entry, min_dist, max_dist in zip(
        *(values.to_pylist() for values in merged.columns)
    ):
        nodes[node_id].least.flat[entry], nodes[node_id].most.flat[entry] = (
            min_dist,
            max_dist,
        )
    return replace(sample_tree, nodes=nodes)


def _with_cell(df: DataFrame, top_tree: Broadcast, lifted: bool) -> DataFrame:
    """Add each vector's ``cell``, treating it as an indexed point if ``lifted``, else a query."""

    def assign_cells(vectors: pa.Array) -> list[pa.Array]:
        points = top_tree.value.lift(to_padded_matrix(vectors))
        points[:, 0] *= lifted
        return [pa.array(top_tree.value.leaves_of(points))]

    return with_computed_columns(df, col("vector"), "cell long", lambda: assign_cells)


def _build_range_queries(
    queries: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, gnat.RangeQueries]:
    """Flatten the ``windows`` column into parent query indices, slots and range queries."""
    query_indices = pc.list_parent_indices(queries["windows"]).to_numpy()
    ranges = pc.list_flatten(queries["windows"])
    slots, low, high = (
        pc.struct_field(ranges, name).to_numpy() for name in ("slot", "low", "high")
    )
    return (
        query_indices,
        slots,
        gnat.RangeQueries(
            to_padded_matrix(queries["vector"])[query_indices], low.copy(), high
        ),
    )


def _make_score_range(slot: Column, low: Column, high: Column) -> Column:
    fields = {"slot": slot, "low": low, "high": high}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _select_valid_vectors(
    df: DataFrame, id_col: str, label_col: str, vector_col: str
) -> DataFrame:
    vectors_df = df.select(
        column(id_col).cast("long").alias("id"),
        column(label_col).cast("string").alias("label"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    return vectors_df.dropna().filter(is_valid_vector(col("vector"))).distinct()
