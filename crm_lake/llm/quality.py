"""Classify document quality using per-language perplexity thresholds under a model trained on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    ln,
    struct,
)

from crm_lake.llm.frames import deduplicate_by_id
from crm_lake.llm.kneser_ney import LanguageModel, compute_perplexities
from crm_lake.operators.columns import alias_columns
from crm_lake.operators.skew import skew_safe_join

# Perplexities are binned in steps of 0.1%, so each language's histogram stays small regardless of document count.
_STEPS_PER_NAT = 1000


def classify_quality(
    docs: DataFrame,
    model: LanguageModel,
    keep_share: float = 0.9,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Flag the lowest-perplexity `keep_share` of each language's documents (doc_id, lang, text) as kept.

    With `labels` (doc_id, quality), a language's keep rate is the fraction of its labelled documents with quality 1.
    `keep_share` then acts as a prior worth one label, so it matters only for languages with few or no labels. Null
    labels and labels for unknown ids are ignored, and a document with multiple labels gets the lowest.

    Returns each `doc_id` with `lang`, `n_words`, `perplexity`, its language's `threshold`, and `kept`. The threshold
    is the keep-rate quantile over all of the language's documents, rounded up by at most 0.1%, and is inclusive.

    Null is treated as its own language. Texts are scored without truncation. Null or blank texts have null
    perplexity and are not kept. Rows with a null id are dropped, and ids are deduplicated by keeping the
    greatest text. Other columns are ignored. Empty input yields no rows.
    """
    deduped = deduplicate_by_id(docs.select("doc_id", "lang", "text"), "doc_id", "text")
    scored = compute_perplexities(deduped, model).join(
        deduped.select("doc_id", struct("lang").alias("language")), "doc_id"
    )
    scored = scored.withColumn("step", ceil(ln("perplexity") * _STEPS_PER_NAT))

    histogram = scored.filter("step IS NOT NULL").groupBy("language", "step").count()
    language_window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(language_window.orderBy("step")) / F.sum(
        "count"
    ).over(language_window)
    cdf = histogram.withColumn("share", cumulative_share)
    target_share = lit(keep_share)
    if labels is not None:
        min_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
        labelled = scored.filter("step IS NOT NULL").join(min_labels, "doc_id")
        good_share = (count_if(col("quality") == 1) + keep_share) / (
            count("quality") + 1
        )
        cdf = cdf.join(
            labelled.groupBy("language").agg(good_share.alias("good_share")),
            "language",
            "left",
        )
        target_share = coalesce("good_share", target_share)
    candidate_bins = cdf.filter(col("share") >= target_share)
    cutoffs = candidate_bins.groupBy("language").agg(F.min("step").alias("last_step"))

    out_cols = alias_columns(
        threshold=exp(col("last_step") / _STEPS_PER_NAT),
        kept=coalesce(col("step") <= col("last_step"), lit(False)),
    )
    return skew_safe_join(scored, cutoffs, ["language"]).select(
        "doc_id", "language.lang", "n_words", "perplexity", *out_cols
    )
