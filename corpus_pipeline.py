"""Build tokenized training data from raw documents: filter, deduplicate, mix and tokenize.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
shared scratch directory, so losing an executor recomputes at most part of one stage. Every stage
handles text of any length without truncation and returns empty output for empty input. All stages
except the last pass extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from lakeprep.llm import mixing, quality, queries
from lakeprep.llm.exact_dedup import drop_exact_duplicates
from lakeprep.llm.near_dedup import drop_near_duplicates
from lakeprep.llm.text import pack_row, unpack_row
from lakeprep.queries.inputs import table
from lakeprep.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier, keeping all of them if there are no labels.

    Null or empty text is scored with the mean label, and the threshold is inclusive. Duplicate
    rows are kept or dropped together.
    """
    model = quality.fit_quality(docs, queries.read_training_labels(spark, sf_dir))
    scored_df = quality.score_quality(
        pack_row(docs, text=col("text")), model, keep=["row"]
    )
    return unpack_row(scored_df.filter(col("score") >= queries.QUALITY_THRESHOLD))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the smallest id.

    Null and empty text compare equal. Duplicate rows collapse to one, and null ids sort last.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked if they share at least 80% of their five-word shingles. Rows with a null
    id or no words are always kept, as are duplicate rows of a retained id.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times to match the target source weights.

    A null source forms its own group, and null text counts as zero words. Duplicate rows are
    counted individually and get the same number of copies.
    """
    return mixing.mix_sources(docs, mixing.cycled_weights(queries.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids``, with a hash of the decoded text for round-trip checks.

    Null or empty text produces no tokens. Duplicate rows are each encoded.
    """
    return queries.round_trip(docs).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mix", mix_to_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
