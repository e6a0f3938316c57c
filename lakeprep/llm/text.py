"""Word-level helpers for the JVM and Python workers, and row packing to avoid name collisions."""

import string
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
    translate,
)

from lakeprep.functions.columns import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(column(col_name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``extra_cols``, avoiding name collisions."""
    row_struct = struct(*map(column, df.columns)).alias("row")
    return df.select(
        row_struct, *(value.alias(name) for name, value in extra_cols.items())
    )


def unpack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    original_cols = [col("row")[name].alias(name) for name in names]
    return df.select(
        *original_cols, *(value.alias(name) for name, value in extra_cols.items())
    )
