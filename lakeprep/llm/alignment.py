"""Align two tokenizations of the same texts for cross-tokenizer distillation.

A *link* pairs an A token with a B token whose byte range overlaps it. A *cut* is a token boundary
shared by both tokenizations, and cuts split the tokens into *groups* that cover the same bytes.

A text's two token lists are aligned with a two-pointer merge, vectorized across the batch: one
NumPy array holds the A and B pointers of every text. Each step emits one link per text, marks a cut
where both tokens end at the same offset, advances the pointers, and drops finished texts. Long
texts are split at cuts into several parallel lanes so that they don't become stragglers.

Tokenization is far more expensive than alignment, so it runs once and is materialized. Counting
links over the corpus then takes one pass, and scoring takes another. A bounded number of the most
frequent id pairs are broadcast and the rest are joined, so the bound doesn't affect the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    shiftright,
    when,
)

from lakeprep.functions.columns import column
from lakeprep.llm.batches import (
    BatchFunction,
    broadcast_with_class,
    slice_batches,
    to_utf8_bytes,
    with_computed_columns,
)
from lakeprep.llm.text import pack_row, unpack_row
from lakeprep.llm.token_pairs import TokenCodec, TokenizerPair, Tokens
from lakeprep.operators.skew import join_lookup
from lakeprep.sources.scratch import materialize

HEAD_PAIRS = 1_000_000
LANE_TOKENS = 64

# An A id and a B id are packed into one 64-bit key.
_B_BITS = 32
_PENDING_PAIRS = 2_000_000
_TOKEN_PAIR_COL = "_token_pair"
_ALIGNMENT_SCHEMA = """a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int>>,
    cuts array<struct<a: int, b: int>>"""
_SCORES_SCHEMA = """n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
    groups string, _rare_pairs array<long>"""


@dataclass(frozen=True)
class TokenizedCorpus:
    """Materialized rows with both tokenizations of each text, and the ``codec`` to unpack them."""

    rows: DataFrame
    codec: TokenCodec

    def computed(
        self, fields_ddl: str, setup: Callable[[], BatchFunction]
    ) -> DataFrame:
        """Return the rows with the packed token column replaced by the computed fields."""
        return with_computed_columns(
            self.rows, col(_TOKEN_PAIR_COL), fields_ddl, setup, self.rows.columns[:-1]
        )


@dataclass(frozen=True)
class Links:
    """The ordered links of a batch: their token indices, and whether a cut follows each link.

    The links of text ``n`` run from ``edges[n]`` to ``edges[n + 1]``.
    """

    a: np.ndarray
    b: np.ndarray
    is_cut: np.ndarray
    edges: np.ndarray


def compute_token_links(a: Tokens, b: Tokens, lane_tokens: int = LANE_TOKENS) -> Links:
    """Compute all links between two tokenizations of the same texts."""
    byte_ends = np.cumsum(a.sizes), np.cumsum(b.sizes)
    text_ends = np.cumsum(a.counts)
    candidates = np.union1d(
        np.arange(lane_tokens, len(a.ids), lane_tokens), text_ends[text_ends > 0]
    )
    b_matches = np.searchsorted(byte_ends[1], byte_ends[0][candidates - 1])
    is_shared = byte_ends[1][b_matches] == byte_ends[0][candidates - 1]
    lane_ends = np.stack([candidates[is_shared], b_matches[is_shared] + 1])

    # One column per lane: its A pointer, its B pointer, and its exclusive end index in A.
    state = np.vstack([np.pad(lane_ends, ((0, 0), (1, 0)))[:, :-1], lane_ends[0]])
    # The sum of a lane's pointers increases at every step, so indexing by it orders the links.
    emitted = np.full(len(a.ids) + len(b.ids), -1)
    while state.size:
        a_pos, b_pos, a_end = state
        end_diff = byte_ends[0][a_pos] - byte_ends[1][b_pos]
        emitted[a_pos + b_pos] = 2 * a_pos + (end_diff == 0)
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
        if not (is_active := a_pos < a_end).all():
            state = state.compress(is_active, axis=1)

    index_sums = np.flatnonzero(emitted >= 0)
    emitted = emitted[index_sums]
    a_indices = emitted >> 1
    offsets = np.searchsorted(a_indices, np.append(0, text_ends))
    return Links(a_indices, index_sums - a_indices, (emitted & 1).astype(bool), offsets)


def tokenize(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> TokenizedCorpus:
    """Encode each text with both tokenizers and materialize the tokens with the ``keep`` columns.

    Null and empty texts produce no tokens, as do texts that either tokenizer can't round-trip.
    Texts are never truncated, duplicate rows are counted and processed individually, and empty
    input produces empty output. Does not shuffle.
    """
    tokenizers_bc = broadcast_with_class(
        docs.sparkSession, TokenizerPair(tokenizers.byte_level, tokenizers.pieces)
    )

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder = tokenizers_bc.value.encoder
        return [encoder.codec.pack(*encoder.encode(texts))]

    tokens_df = with_computed_columns(
        docs,
        to_utf8_bytes(text_col),
        f"{_TOKEN_PAIR_COL} binary",
        lambda: compute,
        keep,
    )
    return TokenizedCorpus(materialize(tokens_df, "tokens"), tokenizers.encoder.codec)


def align(tokenized: TokenizedCorpus) -> DataFrame:
    """Add ``a_ids``, ``b_ids``, ``links`` and ``cuts`` to every row.

    A link holds its two zero-based token indices. A cut holds the A and B token counts before it.
    """
    codec = tokenized.codec

    def compute(tokens: pa.Array) -> list[pa.Array]:
        a, b = codec.unpack(tokens)
        links = compute_token_links(a, b)
        token_offsets = [_counts_to_offsets(side.counts) for side in (a, b)]
        local_indices = [
            (indices - np.repeat(offsets[:-1], np.diff(links.edges))).astype(np.int32)
            for indices, offsets in zip((links.a, links.b), token_offsets)
        ]
        cuts = pa.StructArray.from_arrays(
            [indices[links.is_cut] + 1 for indices in local_indices], ["a", "b"]
        )
        return [
            _to_list_array(token_offsets[0], a.ids),
            _to_list_array(token_offsets[1], b.ids),
            _to_list_array(
                links.edges, pa.StructArray.from_arrays(local_indices, ["a", "b"])
            ),
            _to_list_array(_counts_to_offsets(links.is_cut)[links.edges], cuts),
        ]

    return tokenized.computed(_ALIGNMENT_SCHEMA, lambda: compute)


def count_links(tokenized: TokenizedCorpus) -> DataFrame:
    """Return the link ``count`` per ``a_id`` and ``b_id`` over all texts, including duplicates.

    ``is_best`` flags the pairs with the highest count for their B id, including ties.
    """
    codec = tokenized.codec

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.select(["key", "n_sum"]).rename_columns(["key", "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in slice_batches(batches):
            a, b = codec.unpack(batch[_TOKEN_PAIR_COL])
            keys = _pack_pair_keys(a, b, compute_token_links(a, b))
            pending.append(pa.table(pc.value_counts(keys).flatten(), ["key", "n"]))
            if sum(map(len, pending)) >= _PENDING_PAIRS:
                yield from merge_counts(pending).to_batches()
                pending.clear()
        yield from merge_counts(pending).to_batches() if pending else []

    partial_counts = tokenized.rows.select(_TOKEN_PAIR_COL).mapInArrow(
        count_partition, "key long, n long"
    )
    id_cols = shiftright("key", _B_BITS).alias("a_id"), (
        col("key") % 2**_B_BITS
    ).alias("b_id")
    counts = materialize(
        partial_counts.groupBy(*id_cols).agg(F.sum("n").alias("count")), "links"
    )
    max_counts = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
    # Safe to broadcast: the number of B ids is bounded by the vocabulary size.
    return counts.join(F.broadcast(max_counts), "b_id").select(
        "a_id", "b_id", "count", (col("count") == col("highest")).alias("is_best")
    )


def score_alignments(
    tokenized: TokenizedCorpus,
    counts: DataFrame,
    digest_groups: bool = False,
    head_pairs: int = HEAD_PAIRS,
) -> DataFrame:
    """Score each row by how common its alignment is in the corpus.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and links. Using the
    ``counts`` from ``count_links``, ``count_sum`` sums its links' counts and ``n_best`` counts its
    ``is_best`` links; pairs missing from ``counts`` contribute zero. ``groups`` formats the ids as
    ``a1,a2|b1;a3|b2,b3``. With ``digest_groups`` it holds that string's SHA-256, to save storage.

    A text with no tokens gets zero counts and an empty ``groups``.
    """
    codec = tokenized.codec
    broadcast = counts.sparkSession.sparkContext.broadcast
    pair_key = (shiftleft(col("a_id").cast("long"), _B_BITS) + col("b_id")).alias("key")
    counts = counts.select(pair_key, "count", "is_best")
    top_pairs = counts.orderBy(desc("count"), "key").limit(head_pairs).toArrow()
    top_pairs_bc = broadcast([values.to_numpy() for values in top_pairs.columns])

    def setup() -> BatchFunction:
        id_strings = _build_id_strings(codec.id_count)
        get_indices = pd.Index(top_pairs_bc.value[0]).get_indexer
        # Pairs missing from the broadcast get index -1, which selects the appended zero.
        count, is_best = (np.append(values, 0) for values in top_pairs_bc.value[1:])

        def compute(tokens: pa.Array) -> list[pa.Array]:
            a, b = codec.unpack(tokens)
            links = compute_token_links(a, b)
            keys = _pack_pair_keys(a, b, links)
            indices = get_indices(keys)
            n_groups, n_best, count_sum = (
                np.diff(_counts_to_offsets(values)[links.edges])
                for values in (links.is_cut, is_best[indices], count[indices])
            )
            rare_links = np.flatnonzero(indices < 0)
            return [
                *map(
                    pa.array,
                    (
                        a.counts,
                        b.counts,
                        n_groups,
                        np.diff(links.edges),
                        n_best,
                        count_sum,
                    ),
                ),
                _format_groups(a, b, links, id_strings),
                _to_list_array(
                    np.searchsorted(rare_links, links.edges), keys[rare_links]
                ),
            ]

        return compute

    scored = tokenized.computed(_SCORES_SCHEMA, setup)
    if digest_groups:
        digest = when(column("groups") != "", sha2("groups", 256)).otherwise("")
        scored = scored.withColumn("groups", digest)
    scored = materialize(pack_row(scored, n=monotonically_increasing_id()), "aligned")

    rare_pairs = scored.select("n", explode("row._rare_pairs").alias("key"))
    rare_scores = join_lookup(rare_pairs, counts, ["key"]).groupBy("n")
    rare_scores = rare_scores.agg(
        count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum")
    )
    totals = {
        name: col("row")[name] + coalesce(name, lit(0))
        for name in rare_scores.columns[1:]
    }
    return unpack_row(scored.join(rare_scores, "n", "left"), **totals).drop(
        "_rare_pairs"
    )


def _pack_pair_keys(a: Tokens, b: Tokens, links: Links) -> np.ndarray:
    return np.left_shift(a.ids[links.a], _B_BITS, dtype=np.int64) | b.ids[links.b]


def _build_id_strings(id_count: int) -> pa.Array:
    """Build a lookup table of each id as a decimal string with each possible trailing separator."""
    return pa.array(
        [f"{n}{sep}" for n in range(id_count) for sep in (",", "|", ";", "")]
    )


def _format_groups(
    a: Tokens, b: Tokens, links: Links, id_strings: pa.Array
) -> pa.Array:
    cuts = np.flatnonzero(links.is_cut)
    last_a, last_b = links.a[cuts], links.b[cuts]
    group_sizes = np.column_stack(
        [np.diff(last, prepend=-1) for last in (last_a, last_b)]
    )
    is_a = np.repeat(np.tile([True, False], len(cuts)), group_sizes.ravel())
    a_codes = a.ids * 4
    b_codes = b.ids * 4
    codes = np.empty(len(is_a), np.int32)
    a_codes[last_a] += 1
    b_codes[last_b] += 2
    b_codes[np.cumsum(b.counts)[b.counts > 0] - 1] += 1
    codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
    return pc.binary_join(
        _to_list_array(_counts_to_offsets(a.counts + b.counts), id_strings.take(codes)),
        "",
    )


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
