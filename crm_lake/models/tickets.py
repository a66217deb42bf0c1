"""Predict ticket priority from ticket text."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    upper,
    when,
    xxhash64,
)

from crm_lake.models.training import (
    ModelMetrics,
    constant_model,
    filter_split,
    publish_model,
    split_name,
)
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.records import live_records
from crm_lake.sources.lake import Lake, read_history
from crm_lake.sources.scratch import materialize

PRIORITY_MODEL = "ticket_priorities"
PRIORITIES = ("LOW", "MEDIUM", "HIGH")
DEFAULT_PRIORITY = "MEDIUM"
# Feature selection keeps every word whose chi-squared statistic is significant at p = 0.001.
MIN_CHI_SQUARED = 13.8
# Hashing words into a fixed number of buckets bounds the model size without dropping any words.
WORD_HASH_BUCKETS = 1 << 20


def build_ticket_features(history: DataFrame) -> DataFrame:
    """Return each live ticket's priority `label` (if valid) and the distinct hashed `words` of its full text."""
    tickets = live_records(
        history,
        "tickets",
        "ticket_id",
        subject="subject",
        content="content",
        priority="hs_ticket_priority",
    )
    text = upper(lower(concat_ws(" ", "subject", "content")))
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    hashed_words = array_distinct(
        transform(
            tokens, lambda word: F.hex(pmod(xxhash64(word), lit(WORD_HASH_BUCKETS)))
        )
    )
    label = when(upper("priority").isin(*PRIORITIES), upper("priority"))
    return tickets.select(
        "tenant_id", "ticket_id", *alias_columns(label=label, words=hashed_words)
    )


def _select_vocabulary(train_df: DataFrame, label_counts: dict[str, int]) -> list[str]:
    """Select the vocabulary with a chi-squared test, given the number of tickets per label."""
    n_tickets = sum(label_counts.values())
    occurrences = train_df.select("label", explode("words").alias("word"))
    chi_squared = lit(0.0)
    for label, count in label_counts.items():
        expected = F.count("*") * (count / n_tickets)
        chi_squared += (count_if(col("label") == label) - expected) ** 2 / expected
    word_scores = occurrences.groupBy("word").agg(chi_squared.alias("chi_squared"))
    significant_words = word_scores.filter(col("chi_squared") >= MIN_CHI_SQUARED)
    return sorted(significant_words.select("word").toArrow()["word"].to_pylist())


def fit_priorities(train_df: DataFrame) -> PipelineModel:
    """Fit Naive Bayes on the selected vocabulary, falling back to the most frequent priority if it is empty."""
    label_counts = dict(sorted(train_df.groupBy("label").count().take(len(PRIORITIES))))
    vocabulary = (
        _select_vocabulary(train_df, label_counts) if len(label_counts) > 1 else []
    )
    if not vocabulary:
        return constant_model(
            max(label_counts, key=label_counts.get, default=DEFAULT_PRIORITY)
        )
    stages = [
        CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="words", outputCol="features"
        ),
        NaiveBayes(
            labelCol="label_no", predictionCol="predicted_no", modelType="bernoulli"
        ),
        IndexToString(
            inputCol="predicted_no", outputCol="prediction", labels=list(label_counts)
        ),
    ]
    label_index = array_position(lit(list(label_counts)), col("label")) - 1
    return Pipeline(stages=stages).fit(train_df.withColumn("label_no", label_index))


def predict_priorities(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add the `predicted` priority to the output of `build_ticket_features`."""
    return model.transform(tickets).select(
        *tickets.columns, col("prediction").alias("predicted")
    )


def _evaluate_accuracy(test_df: DataFrame) -> ModelMetrics:
    """Compute the accuracy of the model and of a majority-class baseline."""

    def compute_accuracy(prediction: Column | str) -> Column:
        return avg((col("label") == prediction).cast("int"))

    accuracies = compute_accuracy(col("predicted")), greatest(
        *map(compute_accuracy, PRIORITIES)
    )
    return ModelMetrics("accuracy", *test_df.agg(F.count("*"), *accuracies).first())


def ticket_priority_predictions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train on the text of labelled tickets and predict a priority for every ticket.

    Tickets without a valid priority have the `split_name` 'score'. The model and its test accuracy
    are registered in the lake's `models` table.
    """
    tickets = build_ticket_features(read_history(spark, data_dir))
    tickets = materialize(
        tickets.withColumn("split_name", split_name("ticket_id", "label"))
    )
    model = fit_priorities(filter_split(tickets, "train"))
    predictions = predict_priorities(model, tickets)
    publish_model(
        Lake(spark, lake_dir),
        PRIORITY_MODEL,
        model,
        _evaluate_accuracy(filter_split(predictions, "test")),
    )
    return predictions.select(
        "tenant_id", "ticket_id", "split_name", "label", "predicted"
    )
