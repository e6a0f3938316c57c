"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source to derive a sampling rate. Each document is emitted ``floor(rate)``
times, plus once more with probability equal to the rate's fractional part. The random draw is a
hash of the document id, so it is deterministic across reruns and task retries. A few long documents
can push a small source far from its target, so each source tries several seeds and uses the one
with the lowest error. Documents are never partitioned by source, the sources table is never
collected to the driver, and all processing stays in the JVM.

A null text has size 0, and null is treated as a separate source. A source with zero size or without
a positive weight gets no copies. Rows with the same id, including null, get the same draw. Texts
are never split or truncated, and empty input returns an empty DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from lakeprep.functions.columns import column
from lakeprep.functions.draws import SeededRandom
from lakeprep.llm.text import pack_row, text_or_empty, unpack_row, word_count
from lakeprep.operators.skew import join_lookup
from lakeprep.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

SEED_TRIALS = 16

_DRAW_STEPS = 1 << 40
_ROW_BITS = 33


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cycled_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        # Ids are consecutive within each range partition, so only the per-partition row counts
        # need to go through a single task.
        ordered = sources.orderBy(asc_nulls_last("source"))
        numbered = materialize(
            ordered.withColumn("n", monotonically_increasing_id()), "sources"
        )
        numbered = numbered.withColumn("range", shiftright("n", _ROW_BITS))
        preceding_rows = F.sum("count").over(Window.orderBy("range")) - col("count")
        offsets = (
            numbered.groupBy("range")
            .count()
            .select("range", preceding_rows.alias("before"))
        )
        cycle_index = (col("before") + col("n") % (1 << _ROW_BITS)) % len(cycle)
        weight = get(lit([float(weight) for weight in cycle]), cycle_index.cast("int"))
        return numbered.join(offsets, "range").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def compute_sampling_rates(
    sizes: DataFrame, weights: Weights, share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` for each ``source`` in ``sizes``.

    A budget of ``share`` times the total ``size`` is allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources
    until none exceeds its cap.
    """
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sums"
    )
    sources = materialize(weights(totals), "weights")
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    cap = size * float(max_epochs)

    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        scale = max(scale, (share * total_size - (capped_size or 0)) / uncapped_weight)
        prev_n_capped = n_capped

    target = least(weight * scale, cap)
    rate = when(size == 0, 0.0).when(target == cap, float(max_epochs))
    rate = rate.otherwise(target / size)
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    trials: int = SEED_TRIALS,
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``size`` defaults to the word count of the ``text`` column. Each source uses the best of
    ``trials`` seeds, so adding documents can change its seed and therefore all its draws. With one
    trial, the probability of an extra copy is exactly the rate's fractional part and a document's
    draw never changes. This suits a growing corpus, but small sources deviate more from their
    targets.
    """
    if trials < 1:
        raise ValueError(f"trials must be at least 1, not {trials}")
    packed = pack_row(
        docs, id=column(id_col), source=column(source_col), size=_resolve_size(size)
    )
    sizes = materialize(packed.select("id", "source", "size"), "sizes")
    rates = _with_best_trial(
        sizes, compute_sampling_rates(sizes, weights, share, max_epochs), seed, trials
    )
    return unpack_row(
        join_lookup(packed, rates, ["source"]),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=floor("rate") + _has_extra_copy(seed, col("trial")).cast("long"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    trials: int = SEED_TRIALS,
) -> DataFrame:
    """Return each row unchanged, repeated according to the ``copies`` from ``plan_mix``."""
    packed = pack_row(
        docs, doc_id=column(id_col), source=column(source_col), size=_resolve_size(size)
    )
    planned = plan_mix(
        packed, weights, share, max_epochs, seed, size=col("size"), trials=trials
    )
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return unpack_row(planned.select("row", exploded_copies))


def _has_extra_copy(seed: int, trial: Column) -> Column:
    draw = SeededRandom(seed, struct("id", trial)).integer("mix", 0, _DRAW_STEPS - 1)
    return draw / _DRAW_STEPS < col("rate") % 1


def _with_best_trial(
    sizes: DataFrame, rates: DataFrame, seed: int, trials: int
) -> DataFrame:
    """Add to ``rates`` the ``trial`` whose extra copies are closest to their expected total size."""
    expected_size = col("rate") % 1 * col("source_size")
    extra_copy_flags = (
        _has_extra_copy(seed, lit(i)).cast("long") for i in range(trials)
    )
    errors = array(
        *(F.abs(F.sum(col("size") * flag) - expected_size) for flag in extra_copy_flags)
    )
    best_trial = (
        (array_position(errors, array_min(errors)) - 1).cast("int").alias("trial")
    )
    sizes_with_rates = join_lookup(sizes, rates, ["source"])
    return materialize(sizes_with_rates.groupBy(rates.columns).agg(best_trial), "rates")


def _resolve_size(size: Column | None) -> Column:
    return (
        word_count(text_or_empty("text"))
        if size is None
        else coalesce(size.cast("long"), lit(0))
    )
