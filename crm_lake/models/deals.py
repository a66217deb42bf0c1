"""Predict deal win probabilities and estimate deal amounts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    min_by,
    posexplode_outer,
    when,
)

from crm_lake.functions.numbers import as_number, or_zero
from crm_lake.functions.text import or_empty
from crm_lake.models.training import (
    ModelMetrics,
    constant_model,
    filter_split,
    publish_model,
    split_name,
)
from crm_lake.operators.records import live_records
from crm_lake.schemas import COMPANY_KEY, DEAL_KEY, LOST, WON
from crm_lake.sources.lake import Lake, read_history
from crm_lake.sources.scratch import materialize

WIN_MODEL = "deal_wins"
AMOUNT_MODEL = "deal_amounts"
# Tenants define their own categories. Feature hashing maps them all to this many weights, so none are dropped.
NUM_HASHED_FEATURES = 1 << 16
REGULARIZATION = 0.001
MAX_ITERATIONS = 30
# Clamping log values to this magnitude ensures that exp() returns a positive, finite double.
_LOG_RANGE = 700.0


def _categorical_feature(name: str, value: Column | str) -> Column:
    return concat(lit(f"{name}="), or_empty(value))


def build_deal_features(history: DataFrame) -> DataFrame:
    """Return each live deal's `stage`, `amount` (if positive), and categorical features that leak neither.

    The features in `traits` are the deal type, the industry of its first live company that has one,
    and its company count (zero, one or several).
    """
    deals = live_records(
        history,
        "deals",
        "deal_id",
        stage="dealstage",
        amount="amount",
        deal_type="dealtype",
    )
    deals = deals.withColumn("amount", as_number(col("amount")))
    companies = live_records(history, "companies", "company_id", industry="industry")
    deal_cols = [*DEAL_KEY, "stage", "amount", "deal_type"]
    deal_companies = deals.select(
        *deal_cols, posexplode_outer("company_ids").alias("place", "company_id")
    )
    deal_companies = deal_companies.join(
        companies.select(*COMPANY_KEY, "industry"), COMPANY_KEY, "left"
    )
    categorical_features = array(
        _categorical_feature("type", "deal_type"),
        _categorical_feature(
            "industry", min_by("industry", when(col("industry") != "", col("place")))
        ),
        _categorical_feature(
            "companies", least(count("company_id"), lit(2)).cast("string")
        ),
    )
    features_df = deal_companies.groupBy(*deal_cols).agg(
        categorical_features.alias("traits")
    )
    features_df = features_df.withColumn(
        "amount", when(col("amount") > 0, col("amount"))
    )
    return features_df.withColumns(
        {"log_amount": or_zero(log("amount")), "lacks_amount": col("amount").isNull()}
    )


def _fit(
    train_df: DataFrame,
    target: str,
    numeric_cols: list[str],
    estimator_cls: type,
    default: float,
) -> PipelineModel:
    """Regress `target` on `traits` and `numeric_cols`, or return a constant model if `target` does not vary."""
    min_target, max_target = train_df.agg(F.min(target), F.max(target)).first()
    if min_target == max_target:
        return constant_model(default if min_target is None else float(min_target))
    stages = [
        HashingTF(
            inputCol="traits", outputCol="trait_flags", numFeatures=NUM_HASHED_FEATURES
        ),
        VectorAssembler(inputCols=["trait_flags", *numeric_cols], outputCol="features"),
        estimator_cls(labelCol=target, regParam=REGULARIZATION, maxIter=MAX_ITERATIONS),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score_wins(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add `win_probability` to the output of `build_deal_features`."""
    scored_df = model.transform(features_df)
    # A constant model has no class probabilities, so use its prediction as the probability.
    probability = (
        vector_to_array("probability")[1]
        if "probability" in scored_df.columns
        else col("prediction")
    )
    return scored_df.select(*features_df.columns, probability.alias("win_probability"))


def _evaluate_auc(test_df: DataFrame) -> ModelMetrics:
    """Compute ROC AUC on the test set, with a random-guess baseline of 0.5."""
    n_test, n_won = test_df.agg(count("*"), count_if(col("label") == 1)).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="win_probability", numBins=0
    )
    return ModelMetrics(
        "area_under_roc",
        n_test,
        evaluator.evaluate(test_df) if 0 < n_won < n_test else None,
        0.5,
    )


def deal_win_scores(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression on closed deals and predict every deal's win probability.

    `split_name` is 'train' for closed deals used in training, 'test' for held-out closed deals and
    'score' for open deals. The model and its metrics are registered in the lake's `models` table.
    """
    label = when(col("stage") == WON, 1).when(col("stage") == LOST, 0)
    features_df = build_deal_features(read_history(spark, data_dir)).withColumn(
        "label", label
    )
    features_df = materialize(
        features_df.withColumn("split_name", split_name("deal_id", "label"))
    )
    model = _fit(
        filter_split(features_df, "train"),
        "label",
        ["log_amount", "lacks_amount"],
        LogisticRegression,
        0.5,
    )
    scored_df = score_wins(model, features_df)
    publish_model(
        Lake(spark, lake_dir),
        WIN_MODEL,
        model,
        _evaluate_auc(filter_split(scored_df, "test")),
    )
    return scored_df.select(*DEAL_KEY, "split_name", "label", "win_probability")


def estimate_amounts(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add a positive, finite `estimate` to the output of `build_deal_features`."""
    clamped_prediction = greatest(
        least("prediction", lit(_LOG_RANGE)), lit(-_LOG_RANGE)
    )
    return model.transform(features_df).select(
        *features_df.columns, exp(clamped_prediction).alias("estimate")
    )


def _evaluate_log_error(scored_df: DataFrame) -> ModelMetrics:
    """Compute the mean absolute log error of the model and of a geometric-mean baseline."""
    baseline = filter_split(scored_df, "train").agg(avg("log_amount")).first()[0]
    errors = (
        avg(F.abs(prediction - col("log_amount")))
        for prediction in (log("estimate"), lit(baseline))
    )
    return ModelMetrics(
        "mean_absolute_log_error",
        *filter_split(scored_df, "test").agg(count("*"), *errors).first(),
    )


def deal_amount_estimates(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate every deal's amount from its categorical features, so totals can include unpriced deals.

    The log amount is regressed on deal type and company features. The model and its test metrics
    are registered in the lake's `models` table.
    """
    features_df = build_deal_features(read_history(spark, data_dir))
    features_df = materialize(
        features_df.withColumn("split_name", split_name("deal_id", "amount"))
    )
    model = _fit(
        filter_split(features_df, "train"), "log_amount", [], LinearRegression, 0.0
    )
    scored_df = estimate_amounts(model, features_df)
    publish_model(
        Lake(spark, lake_dir), AMOUNT_MODEL, model, _evaluate_log_error(scored_df)
    )
    return scored_df.select(*DEAL_KEY, "split_name", "amount", "estimate")
