"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the labelled data, in whatever languages it covers. Training features use
out-of-fold lexicons to avoid target leakage, so lexicon matches are as noisy in training as on unseen text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    xxhash64,
)

from crm_lake.llm.arrays import to_list_array
from crm_lake.llm.frames import configure_python_workers, text_or_empty, workspace
from crm_lake.llm.toxic_features import FEATURES, STEM_LENGTH, Lexicon, text_features
from crm_lake.operators.columns import with_pushdown_barrier, alias_columns
from crm_lake.operators.skew import first_row_per_group

_FOLDS = 5
_SKETCH_WORDS = 4
# The z-score for a term's lower confidence bound, and the severity (0 = base rate, 1 = always toxic) needed to keep it.
_STANDARD_ERRORS, _MIN_SEVERITY = 2.0, 0.25
# Hold out a fold for calibration only if it has at least this many examples of each class.
_MIN_CALIBRATION_TEXTS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If training lacked either class, `trees` is None and every text scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 12,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full text of up to `max_examples` hash-sampled documents with `labels` (doc_id, toxic).

    Null labels and ids are ignored, conflicting labels resolve to toxic, and exact or near duplicates count once.
    If only one class is present, the model always predicts that class. With no labels, it always scores 0.
    """
    with workspace(docs.sparkSession) as stage:
        examples = stage(_sample_training_examples(docs, labels, max_examples, seed))
        label_counts = np.zeros((_FOLDS, 2), np.int64)
        for fold, label, count in examples.groupBy("fold", "label").count().collect():
            label_counts[fold, label] = count
        base_rate = float(label_counts[:, 1].sum() / max(label_counts.sum(), 1))
        if not label_counts.sum(axis=0).all():
            return ToxicityModel(base_rate)

        *out_of_fold_lexicons, lexicon = _build_lexicons(examples, base_rate)
        features_df = stage(
            examples.select(
                "doc_id",
                "fold",
                "label",
                _extract_features(out_of_fold_lexicons, col("fold")).alias("values"),
            )
        )
        # The sample is bounded and now purely numeric. One sorted partition makes training reproducible on any cluster.
        features_df = (
            features_df.coalesce(1)
            .sortWithinPartitions("doc_id")
            .withColumn("features", array_to_vector("values"))
        )
        is_holdout = col("fold") == 0
        use_holdout = label_counts[0].min() >= _MIN_CALIBRATION_TEXTS
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=3, stepSize=0.3, maxBins=128, seed=seed
        )
        gbt_model = classifier.fit(
            features_df.filter(~is_holdout) if use_holdout else features_df
        )
        margins = _with_margin(
            features_df.filter(is_holdout) if use_holdout else features_df, gbt_model
        )
        return ToxicityModel(
            base_rate,
            lexicon,
            gbt_model,
            IsotonicRegression(featuresCol="margin").fit(margins),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that the full `text` is toxic) and `predicted` (1 if the score is at least 0.5).

    Only `text` is used, and null is scored as an empty string. All rows are preserved, including duplicates.
    Existing `score` and `predicted` columns are replaced. Requires no shuffle.
    """
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop("score", "predicted").columns
    ]
    return _predict_scores(docs, model).select(
        *passthrough_cols, "score", (col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    return _predict_scores(docs, model).filter(col("score") < threshold).select("row.*")


def _predict_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    configure_python_workers(docs.sparkSession)
    input_row = struct("*").alias("row")
    if model.trees is None:
        return docs.select(input_row, lit(model.base_rate).alias("score"))
    features_df = docs.select(
        input_row,
        array_to_vector(_extract_features([model.lexicon], lit(0))).alias("features"),
    )
    calibrated_df = model.calibration.transform(_with_margin(features_df, model.trees))
    return calibrated_df.select("row", col("prediction").alias("score"))


def _with_margin(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    return gbt_model.transform(df).select(
        *df.columns, vector_to_array("rawPrediction")[1].alias("margin")
    )


def _extract_features(lexicons: list[Lexicon], lexicon_index: Column) -> Column:
    """Compute features for `text` using the lexicon at `lexicon_index`."""

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        values = np.zeros((len(texts), len(FEATURES)))
        lexicon_indices = lexicon_indices.to_numpy()
        for index in np.unique(lexicon_indices):
            values[lexicon_indices == index] = text_features(
                texts.filter(lexicon_indices == index), lexicons[index]
            )
        return to_list_array(np.arange(len(texts) + 1) * len(FEATURES), values.ravel())

    return compute_features("text", lexicon_index)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    valid_labels = (
        labels.filter(col("toxic").isNotNull())
        .select("doc_id", "toxic")
        .join(docs.select("doc_id"), "doc_id")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    )
    sampled_labels = valid_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    tokenized_df = with_pushdown_barrier(
        texts,
        words=array_distinct(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)),
    )
    # Near duplicates usually share their smallest word hashes. Deduplicate them to avoid inflating word severities.
    sketch = F.slice(
        sort_array(transform("words", lambda word: xxhash64(word))), 1, _SKETCH_WORDS
    )
    deduplicated_df = first_row_per_group(
        tokenized_df.withColumn("sketch", xxhash64(sketch)),
        ["sketch", "label"],
        ["doc_id", "text"],
    )
    return deduplicated_df.withColumn("fold", pmod("sketch", lit(_FOLDS)).cast("int"))


def _build_lexicons(examples: DataFrame, base_rate: float) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon built from all folds."""
    stems = array_distinct(
        transform("words", lambda word: substring(word, 1, STEM_LENGTH))
    )
    term_lists = examples.select(
        "fold", "label", posexplode(array("words", stems)).alias("is_stem", "terms")
    )
    occurrences = term_lists.select(
        "fold", "label", "is_stem", explode("terms").alias("term")
    )
    out_of_fold_masks = [col("fold") != fold for fold in range(_FOLDS + 1)]
    severities = [
        _severity(count_if(mask & (col("label") == 1)), count_if(mask), base_rate)
        for mask in out_of_fold_masks
    ]
    severity_cols = [f"without_{fold}" for fold in range(_FOLDS + 1)]
    terms = occurrences.groupBy("is_stem", "term").agg(
        *alias_columns(**dict(zip(severity_cols, severities)))
    )
    severity_table = terms.filter(greatest(*severity_cols) >= _MIN_SEVERITY).toArrow()

    def select_terms(severity_col: str, is_stem: int) -> pa.Table:
        selected = severity_table.filter(
            (pc.field("is_stem") == is_stem) & (pc.field(severity_col) >= _MIN_SEVERITY)
        )
        return pa.table(
            {"term": selected["term"], "severity": selected[severity_col]}
        ).combine_chunks()

    return [
        Lexicon(select_terms(name, 0), select_terms(name, 1)) for name in severity_cols
    ]


def _severity(n_toxic: Column, n_texts: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound on a term's toxicity rate, rescaled so that the base rate maps to 0."""
    z_squared = _STANDARD_ERRORS**2
    error_term = _STANDARD_ERRORS * sqrt(
        try_divide(n_toxic * (n_texts - n_toxic), n_texts) + z_squared / 4
    )
    return (
        (n_toxic + z_squared / 2 - error_term) / (n_texts + z_squared) - base_rate
    ) / (1 - base_rate)
