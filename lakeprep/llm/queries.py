"""Predefined jobs over a directory containing ``documents``, ``labels`` and ``embeddings`` tables.

Each job applies one operator to a full table and reports on every row, with digests in place of
texts. Where a job has an accompanying SQL query, it is the DuckDB reference for its exact columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    length,
    octet_length,
    sha2,
    size,
    when,
)

from lakeprep.llm import (
    alignment,
    bpe,
    language_model,
    licenses,
    mixing,
    mtree,
    quality,
    toxicity,
)
from lakeprep.llm.exact_dedup import mark_exact_duplicates
from lakeprep.llm.hard_negatives import mine_hard_negatives
from lakeprep.llm.labelled import in_fold
from lakeprep.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from lakeprep.llm.suffix_dedup import remove_duplicate_spans
from lakeprep.llm.text import text_or_empty, word_count
from lakeprep.llm.token_pairs import TokenizerPair
from lakeprep.llm.vectors import quantize
from lakeprep.queries.inputs import table
from lakeprep.sources.scratch import materialize

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the 20% held out for testing."""
    return table(spark, data_dir, "labels").filter(~_is_held_out())


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(table(spark, data_dir, "documents"), config)


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a corpus-sized mix, using up to three copies.

    Planning scans its input twice, so texts are first reduced to word counts.
    """
    docs = table(spark, data_dir, "documents")
    num_words = word_count(text_or_empty("text"))
    doc_sizes = materialize(
        docs.select("doc_id", "source", num_words.alias("size")), "sized"
    )
    plan = mixing.plan_mix(
        doc_sizes, mixing.cycled_weights(SOURCE_WEIGHTS), size=col("size")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


SOURCE_SIZES_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
)
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size FROM sized
"""


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return compute_token_digests(round_trip(table(spark, data_dir, "documents")))


def round_trip(docs: DataFrame) -> DataFrame:
    """Encode and decode each text, returning ``doc_id``, ``token_ids`` and the ``decoded`` bytes."""
    return bpe.round_trip(docs, bpe.read_vocabulary(VOCABULARY_FILE), keep=["doc_id"])


def compute_token_digests(tokenized: DataFrame) -> DataFrame:
    """Summarize the output of ``round_trip`` as token counts and SHA-256 digests."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity from the clauses matched by the grammar."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    return _to_predictions(
        toxicity.score_toxicity(docs, model, keep=["doc_id"]), TOXICITY_THRESHOLD
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality from the labels of its nearest neighbours."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_training_labels(spark, data_dir))
    return _to_predictions(
        quality.score_quality(docs, model, keep=["doc_id"]), QUALITY_THRESHOLD
    )


def find_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, quantized to 1/1024."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return mtree.top_k(
        mtree.build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10
    )


TOP_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_dot_product(q.vector, c.vector) AS BIGINT) AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS place
    FROM scored
)
SELECT query_id, CAST(place AS INTEGER) AS rank, vec_id, score FROM ranked WHERE place <= 10
"""


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licences per document. Base columns cover all phrase matches, even suppressed ones."""
    scanned = licenses.scan_licenses(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    phrase_signatures = [rule.signature for rule in licenses.PHRASE_RULES]
    phrase_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(phrase_signatures)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["first_word"]).alias("first_word"),
        array_max(phrase_matches["first_word"]).alias("last_word"),
        format_labels(phrase_matches["label"]).alias("base_labels"),
        format_labels(concat(phrase_matches["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def report_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the copy with the largest id as kept."""
    docs = table(spark, data_dir, "documents")
    digest = sha2(text_or_empty("text"), 256)
    marked = mark_exact_duplicates(
        docs.withColumn("text_sha256", digest), keep="largest"
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 6/7 of the corpus."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 7, 2)
    )
    return language_model.score_texts(
        docs, ~col("held_out"), keep=["doc_id", "held_out"]
    )


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing every repeated 200-byte substring."""
    deduplicated = remove_duplicate_spans(
        table(spark, data_dir, "documents").select("doc_id", "text"), 200
    )
    num_bytes = octet_length(text_or_empty("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mine_training_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five hard negatives for each of five positives, with every 100th embedding as an anchor.

    Vectors are quantized to 1/256. Every seventh label is shifted by one to simulate label noise.
    """
    label, vec_id = col("label"), col("vec_id")
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id",
        when(vec_id % 7 == 0, (label.cast("long") + 1) % 10)
        .otherwise(label)
        .alias("label"),
        quantize(col("embedding"), 256).alias("vector"),
    )
    return mine_hard_negatives(
        vectors, vectors.filter(vec_id % 100 == 0), 5, 5, percent=(80, 100)
    )


TRAINING_TRIPLETS_SQL = """
WITH vectors AS (
    SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
           list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS is_same,
           CAST(list_dot_product(a.vector, c.vector) AS BIGINT) AS score
    FROM vectors AS a JOIN vectors AS c ON a.vec_id <> c.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scored WHERE is_same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       CAST(row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)
            AS INTEGER) AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives AS p JOIN scored AS n USING (anchor_id)
WHERE NOT n.is_same AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    docs = table(spark, data_dir, "documents")
    tokenizers = TokenizerPair.read(*ALIGNED_TOKENIZERS)
    tokenized = alignment.tokenize(docs, tokenizers, keep=["doc_id"])
    link_counts = alignment.count_links(tokenized)
    scored = alignment.score_alignments(tokenized, link_counts, digest_groups=True)
    metric_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return scored.select("doc_id", *metric_cols, col("groups").alias("groups_sha256"))


def _is_held_out() -> Column:
    return in_fold("doc_id", 5, 0)


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
