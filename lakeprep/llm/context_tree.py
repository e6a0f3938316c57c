"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over a table of byte n-grams.

Each byte is split into eight binary decisions. Each decision has a context tree covering zero to
``depth`` preceding bytes, with a Krichevsky-Trofimov (KT) estimator at each node. A node's weighted
probability is the average of its KT probability and the product of its children's weighted
probabilities, which mixes all prunings of the tree by their likelihood on the training text.

An n-gram's ``key`` stores the predicted byte in its lowest eight bits and successively older
context bytes in the higher bits. A node key replaces the predicted byte with a leading 1 and the
bits decided so far, so masking off its high bytes gives its ancestors. The trees are split into
tiers of two levels. The alphabet bounds the size of each subtree in a tier, so tasks process
subtrees in parallel and shuffle only their roots to the next tier. No node is pruned, and the model
is never collected on one machine.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from lakeprep.sources.scratch import materialize
from lakeprep.sources.zones import create_empty_df

_TIER_LEVELS = 2
_ROWS_PER_GROUP = 50_000
_NODES_SCHEMA = "key long, zeros double, ones double, weighted double"
# A node's mixture terms: its ancestors' contribution to P(bit = 1), and the remaining weight.
_SHARES_SCHEMA = "key long, p_one double, left double"


class Nodes(NamedTuple):
    """The nodes of one tree level, with their bit counts and weighted log probabilities."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray


# Converts a group's rows to nodes, plus a callback that builds the result from their mixture terms.
NodeLoader = Callable[
    [pa.Table], tuple[Nodes, Callable[[np.ndarray, np.ndarray], pa.Table]]
]


def compute_context_weights(grams: DataFrame, depth: int) -> DataFrame:
    """Add ``value``, the log10 probability of each n-gram's last byte given its context.

    ``grams`` must have ``key``, ``total`` and ``trained`` columns. N-grams unseen in training add
    zero-count nodes, which don't affect the weights.
    """
    return _compute_tier_weights(
        grams,
        depth,
        _load_leaf_nodes,
        "key long, total long, trained long, value double",
    )


def _compute_tier_weights(
    df: DataFrame, order: int, load_nodes: NodeLoader, schema: str
) -> DataFrame:
    """Weight the subtrees above nodes of context length ``order`` and pass mixture terms down."""
    root_order = max(order - _TIER_LEVELS, 0)
    root_context = shiftright(col("key").bitwiseAND(_context_mask(root_order)), 8)
    bucket = pmod(xxhash64(root_context), lit(df.count() // _ROWS_PER_GROUP + 1))

    def group_by_subtree(table: DataFrame) -> GroupedData:
        return table.withColumn("group", bucket).groupBy("group")

    def compute_roots(table: pa.Table) -> pa.Table:
        return pa.table(
            _propagate_to_ancestors(load_nodes(table)[0], order, root_order)[
                0
            ]._asdict()
        )

    def apply_mixture(table: pa.Table, root_terms: pa.Table) -> pa.Table:
        nodes, build_result = load_nodes(table)
        _, p_one, weight = _propagate_to_ancestors(nodes, order, root_order)
        if len(root_terms):
            root_terms = root_terms.sort_by("key")
            root = np.searchsorted(
                root_terms["key"].to_numpy(), nodes.key & _context_mask(root_order)
            )
            root_p_one = root_terms["p_one"].to_numpy()[root]
            root_weight = root_terms["left"].to_numpy()[root]
            p_one = root_p_one + root_weight * p_one
            weight = root_weight * weight
        return build_result(p_one, weight)

    mixture_df = create_empty_df(df.sparkSession, _SHARES_SCHEMA)
    if root_order:
        roots_df = materialize(
            group_by_subtree(df).applyInArrow(compute_roots, _NODES_SCHEMA), "roots"
        )
        mixture_df = _compute_tier_weights(
            roots_df, root_order, _load_inner_nodes, _SHARES_SCHEMA
        )
    return (
        group_by_subtree(df)
        .cogroup(group_by_subtree(mixture_df))
        .applyInArrow(apply_mixture, schema)
    )


def _load_leaf_nodes(grams: pa.Table):
    keys, train_counts = (
        grams[name].to_numpy()[:, None] for name in ("key", "trained")
    )
    bit_positions = np.arange(8)
    bits = keys >> bit_positions & 1
    bit_prefixes = ((keys & 255) | 256) >> (bit_positions + 1)
    leaf_keys, leaf_idx = np.unique(
        ((keys & ~255) | bit_prefixes).ravel(), return_inverse=True
    )
    zeros, ones = (
        np.bincount(leaf_idx, (train_counts * (bits == bit)).ravel()) for bit in (0, 1)
    )

    def build_result(p_one: np.ndarray, weight: np.ndarray) -> pa.Table:
        p_one = (p_one + weight * _kt_estimate(zeros, ones))[leaf_idx].reshape(
            bits.shape
        )
        log_prob = np.log10(np.maximum(np.where(bits, p_one, 1 - p_one), 1e-16)).sum(
            axis=1
        )
        return grams.select(["key", "total", "trained"]).append_column(
            "value", pa.array(log_prob)
        )

    return Nodes(leaf_keys, zeros, ones, _log_kt(zeros, ones)), build_result


def _load_inner_nodes(table: pa.Table):
    nodes = Nodes(*(table[name].to_numpy() for name in Nodes._fields))
    return nodes, lambda p_one, weight: pa.table(
        {"key": nodes.key, "p_one": p_one, "left": weight}
    )


def _propagate_to_ancestors(
    nodes: Nodes, order: int, root_order: int
) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """Return the ancestors at ``root_order`` and each input node's accumulated mixture terms."""
    num_nodes = len(nodes.key)
    ancestor = np.arange(num_nodes)
    p_one = np.zeros(num_nodes)
    remaining_weight = np.ones(num_nodes)
    for level in reversed(range(root_order, order)):
        keys, parent = np.unique(nodes.key & _context_mask(level), return_inverse=True)
        zeros, ones, log_p_children = (
            np.bincount(parent, values) for values in nodes[1:]
        )
        log_p_kt = _log_kt(zeros, ones)
        log_p_sum = np.logaddexp(log_p_kt, log_p_children)
        nodes, ancestor = (
            Nodes(keys, zeros, ones, log_p_sum - np.log(2)),
            parent[ancestor],
        )
        kt_weight = np.exp(log_p_kt - log_p_sum)[ancestor]
        p_one = (
            kt_weight * _kt_estimate(zeros, ones)[ancestor] + (1 - kt_weight) * p_one
        )
        remaining_weight = (1 - kt_weight) * remaining_weight
    return nodes, p_one, remaining_weight


def _context_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with these bit counts."""
    log_beta = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    return np.where(zeros + ones > 0, log_beta - np.log(np.pi), 0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma using Stirling's series at ``x + 6``, accurate to eight decimals."""
    z = x + 6
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    shift_correction = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    return (z - 0.5) * np.log(z) - z + np.log(2 * np.pi) / 2 + series - shift_correction
