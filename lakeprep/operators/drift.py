"""Inject synthetic schema drift into events, to test for it before producers introduce it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from lakeprep import vocabulary as V
from lakeprep.functions.columns import column
from lakeprep.functions.draws import SeededRandom
from lakeprep.functions.json_text import to_json_omitting_fields


@dataclass(frozen=True)
class DriftRates:
    """Probabilities of the three independent schema changes."""

    drop_region: float = V.DROP_REGION_RATE
    add_nested: float = V.ADD_NESTED_RATE
    drop_message: float = V.DROP_MESSAGE_RATE


DEFAULT_RATES = DriftRates()


def draw_drift_flags(
    key: str, seed: int = 0, rates: DriftRates = DEFAULT_RATES
) -> dict[str, Column]:
    """Return a boolean flag per schema change. Rows with the same ``key`` get the same flags."""
    rng = SeededRandom(seed, column(key))
    return {
        "region_dropped": rng.chance("drop region", rates.drop_region),
        "nested_added": rng.chance("add nested", rates.add_nested),
        "message_dropped": rng.chance("drop message", rates.drop_message),
    }


def inject_drift(
    events: DataFrame,
    key: str = "event_id",
    seed: int = 0,
    rates: DriftRates = DEFAULT_RATES,
) -> DataFrame:
    """Serialize events to JSON in ``line``, randomly dropping region or message or adding a note.

    The output is JSON text because a struct cannot distinguish a missing key from a null one.
    A null payload stays null.
    """
    flags = draw_drift_flags(key, seed, rates)
    note = (
        SeededRandom(seed, column(key)).choice("note", (*V.NOTES, None)).alias("note")
    )
    nested = when(flags["nested_added"], struct(note))
    if "nested" in events.schema["payload"].dataType.names:
        nested = nested.otherwise(col("payload.nested"))
    drifted = events.withColumn("payload", col("payload").withField("nested", nested))
    omit_conditions = {
        "payload.region": flags["region_dropped"],
        "payload.nested": col("payload.nested").isNull(),
        "message": flags["message_dropped"],
    }
    row = struct(*map(column, drifted.columns))
    return drifted.select(to_json_omitting_fields(row, omit_conditions).alias("line"))
