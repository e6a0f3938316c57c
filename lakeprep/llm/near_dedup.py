"""Near-duplicate detection using LSH over SetSketch registers, verified on the full shingle sets.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Documents whose registers match across an entire band are assigned to the same bucket.
3. Each document is compared with the first in its bucket. This connects even a very large group in
   linear time.
4. Remaining pairs that share a bucket but not a group are also compared, so no link is lost. In
   large buckets, an exact filter first finds texts with too many unique shingles to match each
   other, such as pages built from the same template, and those pairs are never generated.

Comparisons run in *tiles*, each holding a bounded number of documents. A tile first prunes pairs
with a likelihood test on their sketches. Texts for the remaining pairs are fetched once per tile
rather than per pair, and only links that merge two groups are emitted. Buckets are never truncated
or forced onto a single task.

Texts with no words and rows with a null id are never linked. Rows that share an id belong to one
group, and any of their texts can link it to another. Ids must be integers. Texts are never
truncated, and empty input produces empty output.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeprep.functions.columns import column
from lakeprep.llm import setsketch
from lakeprep.llm.batches import SLICE_ROWS, to_utf8_bytes, with_computed_columns
from lakeprep.llm.text import pack_row, unpack_row
from lakeprep.operators.components import connected_components
from lakeprep.operators.skew import join_lookup
from lakeprep.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and tuning parameters for the near-duplicate search."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Allowed LSH false negative rate at the threshold. The rate is far lower for more similar pairs.
    miss_rate: float = 1e-5
    # Skip verifying a pair if the log-likelihood ratio for being below the threshold exceeds this.
    evidence: float = 14.0
    # Number of documents on each side of a tile.
    block: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.block < 1:
            raise ValueError(f"no search is possible with {self}")

    @property
    def band_width(self) -> int:
        """Number of registers per LSH band."""
        return setsketch.band_width(self.threshold, self.miss_rate)


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, rule), "sketches")
    valid_sketches = sketches.where("id IS NOT NULL AND size > 0")
    unique_sketches = valid_sketches.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.min("size").alias("size"),
        F.min("registers").alias("registers"),
    )
    unique_sketches = materialize(unique_sketches, "sets")
    exact_matches = join_lookup(
        valid_sketches,
        unique_sketches.select("digest", col("id").alias("first")),
        ["digest"],
    )

    members = materialize(_find_candidate_buckets(unique_sketches, rule), "buckets")
    candidate_ids = members.select("id").distinct()
    candidates = materialize(texts.join(candidate_ids, "id", "semi"), "candidates")

    links = _find_group_links(
        _build_star_tiles(members, rule), unique_sketches, candidates, rule
    )
    groups = connected_components(links.union(exact_matches.select("id", "first")))
    members = _with_group(members, groups).select("bucket", "band", "id", "group")
    members = _with_exclusion_group(materialize(members, "members"), candidates, rule)
    remaining_tiles = _remainder_tiles(members, rule)
    group_merges = connected_components(
        _find_group_links(remaining_tiles, unique_sketches, candidates, rule)
    )

    initial_groups = _with_group(sketches.select("id", "size"), groups)
    merged = join_lookup(
        initial_groups,
        group_merges.withColumnRenamed("node", "group"),
        ["group"],
        "left",
    )
    component_id = coalesce("root", "group")
    return merged.select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, leaving them unchanged.

    All rows sharing that id are kept; run ``drop_exact_duplicates`` first to remove repeated rows.
    """
    groups = find_near_duplicate_groups(docs, rule, id_col, text_col)
    duplicate_ids = groups.where("NOT kept").select(column(id_col).alias("id"))
    return unpack_row(
        pack_row(docs, id=column(id_col)).join(duplicate_ids, "id", "anti")
    )


def _compute_sketches(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = [
            setsketch.hash_shingles(text, rule.shingle_words)
            for text in batch.to_pylist()
        ]
        return [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            pa.array(
                (setsketch.sketch(shingles).tobytes() for shingles in shingle_sets),
                pa.binary(),
            ),
        ]

    schema_ddl = "size long, digest binary, registers binary"
    return with_computed_columns(
        texts, col("text"), schema_ddl, lambda: sketch_batch, ["id"]
    )


def _find_candidate_buckets(sketches: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with each bucket's ``first`` id and count."""
    band_width = rule.band_width
    band = explode(
        sequence(lit(0), lit(setsketch.NUM_REGISTERS // band_width - 1))
    ).alias("band")
    band_registers = substring(
        "registers", col("band") * band_width + 1, lit(band_width)
    )
    banded = sketches.select("id", "registers", band)
    banded = banded.select(
        "id", "band", xxhash64("band", band_registers).alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("id").alias("first"), F.count("*").alias("count")
    )
    return join_lookup(banded, buckets.where("count > 1"), ["bucket"])


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = join_lookup(df, groups.withColumnRenamed("node", "id"), ["id"], "left")
    return joined.withColumn("group", coalesce("root", "id")).drop("root")


def _count_blocks(count: Column, rule: SimilarityConfig) -> Column:
    return ceil(count / rule.block)


def _build_star_tiles(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build tiles that compare a bucket's first document with each block of its other members."""
    pairs = (
        members.where("id != first")
        .groupBy("first", "id")
        .agg(F.max("count").alias("count"))
    )
    block = pmod(xxhash64("id"), _count_blocks(col("count"), rule))
    endpoints = posexplode(array("first", "id")).alias("side", "id")
    tiles = pairs.select(xxhash64("first", block).alias("tile"), endpoints).distinct()
    return tiles.select(
        "tile",
        "id",
        col("id").alias("group"),
        lit(0).alias("band"),
        (col("side") == 0).alias("left"),
        (col("side") == 1).alias("right"),
    )


def _with_exclusion_group(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add ``camp``, an exclusion group whose members need not be compared with each other.

    Suppose a text has u shingles unique to its group and s shared ones. Linking two groups at
    threshold t requires (1 - t) * min(s1, s2) >= t * (u1 + u2). Two texts that both have
    (1 - t) * s < 2t * u (``is_loner``) can never satisfy this, so they share a null ``camp``; all
    others use their group id. Counting shingles only pays off for buckets with more than one block
    of documents outside their largest group.
    """
    members = members.withColumn("camp", col("group"))
    hot_buckets = materialize(
        _summarize_exclusion_groups(members, rule).where("outer > 1").select("bucket"),
        "crowded",
    )
    if hot_buckets.isEmpty():
        return members

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = [
            setsketch.hash_shingles(text, rule.shingle_words)
            for text in batch.to_pylist()
        ]
        return [
            pa.array(
                [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
            )
        ]

    hot_members, other_members = (
        join_lookup(members, hot_buckets, ["bucket"], how) for how in ("semi", "anti")
    )
    hot_texts = texts.join(hot_members.select("id", "group").distinct(), "id")
    keep_cols = ["id", "group"]
    shingle_sets = with_computed_columns(
        hot_texts, col("text"), "set array<long>", lambda: shingle_batch, keep_cols
    )
    text_keys = ["id", xxhash64("set").alias("version"), size("set").alias("size")]
    shingles = shingle_sets.select(
        *text_keys, "group", explode("set").alias("shingle")
    ).distinct()
    shingles = materialize(shingles, "shingles")
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") == F.max("group")).alias("is_own")
    )
    per_text = join_lookup(shingles, shingle_flags, ["shingle"]).groupBy(
        "id", "version", "size"
    )
    u, t = count_if("is_own"), rule.threshold
    per_text = per_text.agg(
        ((1 - t) * (col("size") - u) + 1e-6 < 2 * t * u).alias("is_loner")
    )
    doc_flags = per_text.groupBy("id").agg(F.min("is_loner").alias("is_loner"))
    exclusion_group = when(~col("is_loner"), col("group"))
    hot_members = (
        hot_members.join(doc_flags, "id")
        .withColumn("camp", exclusion_group)
        .drop("is_loner")
    )
    return materialize(other_members.unionByName(hot_members), "camps")


def _summarize_exclusion_groups(
    members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return each bucket's ``largest`` exclusion group and the block counts outside and inside it."""
    group_size = col("count")
    return (
        members.groupBy("bucket", "camp")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct(group_size, "camp"))["camp"].alias("largest"),
            _count_blocks(F.sum(group_size) - F.max(group_size), rule).alias("outer"),
            _count_blocks(F.max(group_size), rule).alias("inner"),
        )
    )


def _remainder_tiles(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build tiles covering every pair that shares a bucket but not an exclusion group.

    Blocks outside the bucket's largest exclusion group are numbered first, then those inside it.
    Inner blocks are only compared with outer blocks, so a bucket with one large group and a few
    other documents takes linear time.
    """
    buckets = _summarize_exclusion_groups(members, rule)
    num_outer, num_inner, block, other_block = map(
        col, ("outer", "inner", "block", "other")
    )
    in_largest = col("camp").eqNullSafe(col("largest"))
    id_hash = xxhash64("id")
    assigned = join_lookup(
        members, buckets.where(num_outer > 0), ["bucket"]
    ).withColumn(
        "block",
        when(in_largest, num_outer + pmod(id_hash, num_inner)).otherwise(
            pmod(id_hash, num_outer)
        ),
    )
    num_tiles = when(in_largest, num_outer).otherwise(num_outer + num_inner)
    return assigned.withColumn(
        "other", explode(sequence(lit(0), num_tiles - 1))
    ).select(
        xxhash64(
            "bucket", least(block, other_block), greatest(block, other_block)
        ).alias("tile"),
        "id",
        "group",
        "band",
        (block <= other_block).alias("left"),
        (block >= other_block).alias("right"),
    )


def _find_group_links(
    tiles: DataFrame, sketches: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return pairs of groups connected by a verified match within a tile."""
    band_width = rule.band_width
    candidates = _apply_per_tile(
        tiles.join(sketches.drop("digest"), "id"),
        lambda rows: _screen_candidates(list(rows), rule, band_width),
        "tile long, id long, group long, partners array<long>",
    )
    return _apply_per_tile(
        candidates.join(texts, "id"),
        lambda rows: _verify_candidates(rows, rule),
        "a long, b long",
    )


def _apply_per_tile(df: DataFrame, func: Callable, schema_ddl: str) -> DataFrame:
    """Apply ``func`` to each tile's rows. Most tiles are tiny, so they share Arrow batches."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        records = (
            record for batch_slice in slices for record in batch_slice.to_pylist()
        )
        tiles = itertools.groupby(records, itemgetter("tile"))
        results = (result for _, tile in tiles for result in func(tile))
        for chunk in itertools.batched(results, SLICE_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema_ddl)
    )


def _screen_candidates(
    rows: list[dict], rule: SimilarityConfig, band_width: int
) -> Iterator[dict]:
    """Yield the tile's candidate documents, each with its right-side candidate ids in ``partners``."""
    ids, groups, sizes, is_left, is_right = (
        np.array([row[name] for row in rows])
        for name in ("id", "group", "size", "left", "right")
    )
    registers = np.frombuffer(b"".join(row["registers"] for row in rows), np.uint8)
    registers = registers.reshape(len(rows), -1)
    a, b = (
        np.ravel(side)
        for side in np.meshgrid(np.flatnonzero(is_left), np.flatnonzero(is_right))
    )
    size_mask = np.minimum(sizes[a], sizes[b]) + 1e-6 >= rule.threshold * np.maximum(
        sizes[a], sizes[b]
    )
    pair_mask = size_mask & (groups[a] != groups[b]) & (~is_left[b] | (a < b))
    a, b = a[pair_mask], b[pair_mask]

    # Skip pairs that match in an earlier band; a pair is handled by the first band it shares.
    earlier_bands = (
        registers[:, : min(row["band"] for row in rows) * band_width]
        .copy()
        .view(f"V{band_width}")
    )
    for band_values in earlier_bands.T:
        if len(a):
            differs = band_values[a] != band_values[b]
            a, b = a[differs], b[differs]

    partner_ids = defaultdict(set)
    candidate_indices = set()
    for i in range(0, len(a), SLICE_ROWS):
        a_chunk = a[i : i + SLICE_ROWS]
        b_chunk = b[i : i + SLICE_ROWS]
        _, log_ratio = setsketch.estimate_similarity(
            registers[a_chunk],
            registers[b_chunk],
            (sizes[a_chunk], sizes[b_chunk]),
            rule.threshold,
        )
        is_candidate = log_ratio <= rule.evidence
        for left_idx, right_idx in zip(
            a_chunk[is_candidate].tolist(), b_chunk[is_candidate].tolist()
        ):
            partner_ids[left_idx].add(rows[right_idx]["id"])
            candidate_indices |= {left_idx, right_idx}
    for i in candidate_indices:
        yield rows[i] | {"partners": sorted(partner_ids[i])}


def _verify_candidates(rows: Iterator[dict], rule: SimilarityConfig) -> Iterator[dict]:
    """Yield links verified by exact Jaccard similarity, skipping groups already merged in this tile."""
    sets_by_id = defaultdict(dict)
    group_by_id = {}
    partner_ids = defaultdict(set)
    for row in rows:
        shingles = setsketch.hash_shingles(row["text"], rule.shingle_words)
        sets_by_id[row["id"]][xxhash.xxh3_128_digest(shingles)] = shingles
        group_by_id[row["id"]] = row["group"]
        partner_ids[row["id"]].update(row["partners"])

    numerator, denominator = Fraction(str(rule.threshold)).as_integer_ratio()
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            node = parent[node]
        return node

    def are_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return denominator * overlap >= numerator * (len(left) + len(right) - overlap)

    for left_id, right_ids in partner_ids.items():
        for right_id in right_ids:
            low, high = sorted(
                (find_root(group_by_id[left_id]), find_root(group_by_id[right_id]))
            )
            set_pairs = itertools.product(
                sets_by_id[left_id].values(), sets_by_id[right_id].values()
            )
            if low != high and any(itertools.starmap(are_similar, set_pairs)):
                parent[high] = low
                yield {"a": high, "b": low}
