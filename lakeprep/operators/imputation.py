"""Impute missing message types with a classifier trained on the other event fields."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from lakeprep.sources.scratch import materialize
from lakeprep.vocabulary import MESSAGES

# Feature hashing caps the number of weights per label, regardless of vocabulary size.
HASHED_FEATURES = 2**14
# Kept small because most hashed features never occur and would otherwise dilute the rarer labels.
SMOOTHING = 0.01

# A whitespace-delimited token containing at least one letter.
_WORD = r"(?<!\S)[^\s\p{L}]*+\p{L}\S*"


@dataclass(frozen=True)
class MessageModel:
    """A naive Bayes classifier and its labels. Predicts a constant with fewer than two labels."""

    labels: list[str]
    classifier: NaiveBayesModel | None = None

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``predicted_message``, which depends only on the free text, source and payload."""
        if self.classifier is None:
            return events.withColumn("predicted_message", lit(self.labels[0]))
        scored = self.classifier.transform(
            _hash_features(events.withColumn("_terms", _terms()))
        )
        label = get(lit(self.labels), col("_prediction").cast("int"))
        return scored.select(*events.columns, label.alias("predicted_message"))


def train_message_model(events: DataFrame) -> MessageModel:
    """Fit the model to all events that have a known message.

    Events with identical terms and message are first aggregated into one weighted example.
    Training is a single, deterministic counting pass.
    """
    labelled = events.filter(col("message").isin(*MESSAGES))
    examples = materialize(
        labelled.groupBy("message", _terms().alias("_terms")).count(), "examples"
    )
    labels = sorted(
        label for (label,) in examples.select("message").distinct().collect()
    )
    if len(labels) < 2:
        return MessageModel(labels or [MESSAGES[0]])
    label = array_position(lit(labels), col("message")) - 1
    classifier = NaiveBayes(
        featuresCol="_features",
        labelCol="_label",
        weightCol="count",
        predictionCol="_prediction",
        probabilityCol="",
        rawPredictionCol="",
        smoothing=SMOOTHING,
    )
    return MessageModel(
        labels, classifier.fit(_hash_features(examples.withColumn("_label", label)))
    )


def _terms() -> Column:
    """Return the distinct words of the free text, with numbers masked, plus categorical terms."""
    masked = regexp_replace(lower(coalesce("raw_blob", lit(""))), r"\d+", "0")
    words = array_distinct(regexp_extract_all(masked, lit(_WORD), 0))
    fields = ("source", "payload.region", "payload.nested.note")
    categorical_terms = [concat(lit(f"{name} "), col(name)) for name in fields]
    return concat(words, array_compact(array(*categorical_terms)))


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=HASHED_FEATURES
    )
    return hashing_tf.transform(df)
