"""Exact top-k inner product search using paged M-trees (Ciaccia, Patella and Zezula, 1997).

Vectors are augmented with one extra coordinate so that all vectors in a tree have the same norm.
A larger inner product then means a smaller Euclidean distance, and the triangle inequality applies.
Each page entry stores a vector, its distance to the page's parent and, in internal pages, the
covering radius of its child page. Pages are traversed best-first. Entries pruned by the stored
distances need no inner product, and pages pruned by their covering radius are not read.

The root page is broadcast. Its entries come from a bounded sample, and each defines a Voronoi cell:
all rows for which it is the nearest entry. The other pages are stored as DataFrame rows, with one
tree per shard of a cell. A query first probes one shard of its nearest cell. Those hits bound its
search radius, and it is then routed only to cells whose covering radius overlaps that range. Scores
are exact 64-bit integers; floating point is used only for bounds, with an error margin.

Vectors hold integers of any magnitude; see ``vectors``. Rows with a null id or vector, or with a
null or non-finite component, are ignored.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeprep.functions.columns import column
from lakeprep.llm import shards
from lakeprep.llm.batches import (
    broadcast_with_class,
    slice_batches,
    with_computed_columns,
)
from lakeprep.llm.vectors import (
    EPSILON,
    MIN_SCORE,
    NO_SCORE,
    to_padded_matrix,
    check_score_overflow,
    pairwise_distances,
    exact_products,
    sample_farthest_points,
    is_valid_vector,
    augment_vectors,
    profile_vectors,
    rough_products,
)
from lakeprep.sources.scratch import materialize

# ``targets`` holds row ids in leaf pages and child page ids otherwise. Page 0 is a shard's root.
PAGES_SCHEMA = (
    "cell long, part long, page long, is_leaf boolean, length double, targets array<long>, "
    "vectors array<array<double>>, parent_distances array<double>, radii array<double>"
)
_QUERY_KEYS = ["id", "version"]
_HITS_SCHEMA = "id long, version long, vec_id long, score long"
# Smaller cells are easier to prune, but each should represent several sampled rows.
_CELLS_PER_SHARD, _SAMPLES_PER_CELL = 4, 8


@dataclass(frozen=True)
class Root:
    """The cells' augmented routing objects, their covering radii, and the common vector norm."""

    points: np.ndarray
    radii: np.ndarray
    length: float

    def reached(self, queries: np.ndarray, min_scores: np.ndarray) -> list[np.ndarray]:
        """Return, for each query, the cells that may contain a row meeting its minimum score."""
        squared_norms = np.square(queries).sum(axis=1) + self.length**2
        search_radii = np.sqrt(
            np.maximum(squared_norms - 2.0 * min_scores, 0)
        ) + EPSILON * (np.sqrt(squared_norms) + 1)
        search_radii[min_scores <= MIN_SCORE] = np.inf
        lower_bounds = (
            pairwise_distances(augment_vectors(queries, 0), self.points) - self.radii
        )
        return [
            np.flatnonzero(in_range)
            for in_range in lower_bounds <= search_radii[:, None]
        ]


@dataclass(frozen=True)
class Index:
    """The broadcast ``root``, each cell's shard count (``parts``), and the pages of all shards."""

    root: Broadcast
    cells: DataFrame
    pages: DataFrame


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = 16_384,
    page_size: int = 64,
    sample_size: int = 16_384,
) -> Index:
    """Build an M-tree index over ``df``, in shards of up to roughly ``shard_rows`` rows.

    Root entries are chosen from a sample of ``sample_size`` rows, which does not affect results.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")
    schema = to_arrow_schema(StructType.fromDDL(PAGES_SCHEMA))

    def build_shard_tree(key: tuple, shard: pa.Table) -> pa.Table:
        ids = np.repeat(shard["id"], shard["count"])
        vectors = to_padded_matrix(shard["vector"])
        pages = bulk_load(ids, np.repeat(vectors, shard["count"], axis=0), page_size)
        shard_key = {name: value.as_py() for name, value in zip(("cell", "part"), key)}
        return pa.Table.from_pylist([page | shard_key for page in pages], schema)

    # Split duplicates into chunks so that even a heavily duplicated row is spread across shards.
    counted = (
        _select_valid_vectors(df, id_col, vector_col).groupBy("id", "vector").count()
    )
    chunk_id = explode(sequence(lit(0), ceil(col("count") / page_size) - 1))
    chunk_size = least(col("count") - col("bunch") * page_size, lit(page_size))
    counted = materialize(
        counted.withColumn("bunch", chunk_id).withColumn("count", chunk_size), "vectors"
    )

    count, max_norm, sample = profile_vectors(counted, sample_size)
    n_cells = min(
        _CELLS_PER_SHARD * count // shard_rows, len(sample) // _SAMPLES_PER_CELL
    )
    points = sample_farthest_points(augment_vectors(sample, max_norm), n_cells)
    spark = df.sparkSession
    root = Root(points, np.zeros(len(points)), max_norm)
    assigned = materialize(
        _with_cell(counted, broadcast_with_class(spark, root), max_norm), "cells"
    )
    n_shards = ceil(F.sum("count") / shard_rows).alias("parts")
    covering_radius = F.max("distance").alias("radius")
    cells = materialize(assigned.groupBy("cell").agg(n_shards, covering_radius), "root")
    for cell, _, radius in cells.collect():
        root.radii[cell] = radius

    cells = cells.drop("radius")
    sharded = shards.with_part(assigned, cells, xxhash64("id", "vector", "bunch"))
    pages = sharded.groupBy(shards.SHARD_KEYS).applyInArrow(
        build_shard_tree, PAGES_SCHEMA
    )
    return Index(broadcast_with_class(spark, root), cells, materialize(pages, "index"))


def top_k(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller id, and rows with the query's own id are excluded. Queries are
    deduplicated, but each duplicate of an indexed row gets its own rank. An empty index or query
    set returns no rows. Raises an error if a returned score overflows 64 bits.
    """
    schema = to_arrow_schema(StructType.fromDDL(_HITS_SCHEMA))

    def search_shard(pages: pa.Table, block: pa.Table) -> pa.Table:
        if not len(pages) or not len(block):
            return schema.empty_table()
        query_ids = block["id"].to_numpy()
        ids, scores, _ = search(pages, query_ids, to_padded_matrix(block["vector"]), k)
        row, rank = np.nonzero(scores > NO_SCORE)
        hit_columns = [
            query_ids[row],
            block["version"].to_numpy()[row],
            ids[row, rank],
            scores[row, rank],
        ]
        return pa.Table.from_arrays(hit_columns, schema=schema)

    query_df = _select_valid_vectors(queries, id_col, vector_col).distinct()
    query_df = _with_cell(
        query_df.withColumn("version", xxhash64("vector")), index.root, radius=0
    )
    query_df = materialize(
        shards.with_part(query_df, index.cells, xxhash64(*_QUERY_KEYS)), "queries"
    )
    initial_hits = materialize(
        shards.query_shards(
            index.pages, query_df, block_rows, search_shard, _HITS_SCHEMA
        ),
        "first-hits",
    )
    min_score = when(F.count("*") == k, F.min("score")).alias("floor")
    bounded_queries = query_df.join(
        initial_hits.groupBy(_QUERY_KEYS).agg(min_score), _QUERY_KEYS, "left"
    )
    remaining_hits = shards.query_shards(
        index.pages,
        route(index, bounded_queries),
        block_rows,
        search_shard,
        _HITS_SCHEMA,
    )

    rank_window = Window.partitionBy(_QUERY_KEYS).orderBy(desc("score"), "vec_id")
    ranked = initial_hits.union(remaining_hits).withColumn(
        "rank", row_number().over(rank_window)
    )
    query_id = col("id").alias("query_id")
    score = check_score_overflow(col("score")).alias("score")
    return ranked.where(col("rank") <= k).select(query_id, "rank", "vec_id", score)


def route(index: Index, queries: DataFrame) -> DataFrame:
    """Route each query to all shards, except its own, that may score at least its ``floor``."""
    root = index.root

    def add_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            min_scores = batch["floor"].fill_null(MIN_SCORE).to_numpy()
            cells = root.value.reached(to_padded_matrix(batch["vector"]), min_scores)
            yield batch.append_column("reached", pa.array(cells, pa.list_(pa.int64())))

    queries = queries.select(*_QUERY_KEYS, *shards.SHARD_KEYS, "floor", "vector")
    schema = queries.withColumn("reached", lit(None).cast("array<long>")).schema
    return shards.route_to_other_shards(
        queries.mapInArrow(add_candidate_cells, schema), index.cells
    )


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[dict]:
    """Build a balanced M-tree over the vectors and return its pages."""
    max_norm = float(np.sqrt(np.square(vectors, dtype=float).sum(axis=1).max()))
    points = augment_vectors(vectors, max_norm)
    pages = []

    def compute_distances(members: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(points[members] - points[centre], axis=1)

    def split_clusters(members: np.ndarray, n_clusters: int) -> Iterator[np.ndarray]:
        """Yield equal-sized clusters by recursive bisection between two distant pivots.

        Duplicates are split like any other points.
        """
        if n_clusters == 1:
            yield members
            return
        pivot_a = members[compute_distances(members, members[0]).argmax()]
        pivot_b = members[compute_distances(members, pivot_a).argmax()]
        order = members[
            np.argsort(
                points[members] @ (points[pivot_a] - points[pivot_b]), kind="stable"
            )
        ]
        split_index = len(members) * (n_clusters // 2) // n_clusters
        yield from split_clusters(order[:split_index], n_clusters // 2)
        yield from split_clusters(order[split_index:], n_clusters - n_clusters // 2)

    def add_page(members: np.ndarray, parent: int | None) -> int:
        page = {
            "page": len(pages),
            "is_leaf": len(members) <= page_size,
            "length": max_norm,
        }
        pages.append(page)
        if page["is_leaf"]:
            entries, targets, radii = members, ids[members], np.zeros(len(members))
        else:
            clusters = list(
                split_clusters(members, min(page_size, -(-len(members) // page_size)))
            )
            entries = np.array(
                [c[(points[c] @ points[c].mean(axis=0)).argmax()] for c in clusters]
            )
            targets = [
                add_page(cluster, centre) for cluster, centre in zip(clusters, entries)
            ]
            radii = [
                compute_distances(cluster, centre).max()
                for cluster, centre in zip(clusters, entries)
            ]
        parent_distances = (
            np.zeros(len(entries))
            if parent is None
            else compute_distances(entries, parent)
        )
        page |= {
            "targets": targets,
            "radii": radii,
            "parent_distances": parent_distances,
        }
        page["vectors"] = list(vectors[entries])
        return page["page"]

    add_page(np.arange(len(ids)), None)
    return pages


def search(
    pages: pa.Table, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` ids and scores in one tree, and the inner product count.

    Queries traverse the tree as a batch. A page's queue priority is the smallest lower bound among
    the queries that may need it, and each query is rechecked when the page is popped.
    """
    pages = pages.sort_by("page")
    squared_norms = (
        np.square(queries, dtype=float).sum(axis=1) + pages["length"][0].as_py() ** 2
    )
    margin = EPSILON * (np.sqrt(squared_norms) + 1)
    top_ids = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), NO_SCORE)

    def scores_to_distances(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squared_norms[rows, None] - 2.0 * scores, 0))

    all_rows, n_products = np.arange(len(queries)), 0
    queue = [(0.0, 0, all_rows, np.zeros(len(queries)), np.zeros(len(queries)))]
    while queue:
        _, page_id, rows, page_bounds, dist_to_parent = heapq.heappop(queue)
        entries = (
            pages[name][page_id].values
            for name in ("targets", "parent_distances", "radii")
        )
        targets, parent_distances, radii = (values.to_numpy() for values in entries)
        search_radii = (
            scores_to_distances(rows, top_scores[rows, -1:]) + margin[rows, None]
        )
        search_radii[top_scores[rows, -1] <= MIN_SCORE] = np.inf
        entry_bounds = np.abs(dist_to_parent[:, None] - parent_distances) - radii
        is_candidate = (page_bounds[:, None] <= search_radii) & (
            entry_bounds <= search_radii
        )
        query_mask = is_candidate.any(axis=1)
        entry_mask = is_candidate.any(axis=0)
        if not query_mask.any():
            continue
        rows, search_radii, targets, radii = (
            rows[query_mask],
            search_radii[query_mask],
            targets[entry_mask],
            radii[entry_mask],
        )
        vectors = to_padded_matrix(pages["vectors"][page_id].values)[entry_mask]
        is_leaf = pages["is_leaf"][page_id].as_py()
        scores = (exact_products if is_leaf else rough_products)(queries[rows], vectors)
        n_products += scores.size

        if is_leaf:
            scores[query_ids[rows, None] == targets] = NO_SCORE
            can_improve = (scores >= top_scores[rows, -1:]).any(axis=1)
            rows, scores = rows[can_improve], scores[can_improve]
            ids = np.hstack([top_ids[rows], np.broadcast_to(targets, scores.shape)])
            scores = np.hstack([top_scores[rows], scores])
            order = np.lexsort((ids, -scores))[:, :k]
            top_ids[rows], top_scores[rows] = (
                np.take_along_axis(x, order, 1) for x in (ids, scores)
            )
        else:
            for child, radius, dist_to_child in zip(
                targets, radii, scores_to_distances(rows, scores).T
            ):
                in_range = dist_to_child - radius <= search_radii[:, 0]
                if in_range.any():
                    dist_to_centre = dist_to_child[in_range]
                    page_bounds = dist_to_centre - radius
                    heapq.heappush(
                        queue,
                        (
                            page_bounds.min(),
                            child,
                            rows[in_range],
                            page_bounds,
                            dist_to_centre,
                        ),
                    )
    return top_ids, top_scores, n_products


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    selected = df.select(
        column(id_col).cast("long"), column(vector_col).cast("array<double>")
    )
    return selected.toDF("id", "vector").dropna().where(is_valid_vector(col("vector")))


def _with_cell(df: DataFrame, root: Broadcast, radius: float) -> DataFrame:
    """Add each vector's nearest ``cell`` and its ``distance``, after augmenting to ``radius``."""

    def find_nearest_cells(vectors: pa.Array) -> list[pa.Array]:
        distances = pairwise_distances(
            augment_vectors(to_padded_matrix(vectors), radius), root.value.points
        )
        return [pa.array(distances.argmin(axis=1)), pa.array(distances.min(axis=1))]

    return with_computed_columns(
        df, col("vector"), "cell long, distance double", lambda: find_nearest_cells
    )
