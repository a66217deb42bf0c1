"""Approximate quantiles of deal amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from crm_lake.functions.numbers import as_number
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.records import live_records
from crm_lake.sources.lake import read_history

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def amount_quantiles(history: DataFrame) -> DataFrame:
    """Estimate deal amount quantiles per tenant by merging small sketches built in parallel."""
    deals = transform_columns(
        live_records(history, "deals", "deal_id", amount="amount"), as_number, "amount"
    )
    estimates = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    tenant_stats = deals.groupBy("tenant_id").agg(
        *alias_columns(
            n_deals=count("amount"),
            min_amount=F.min("amount"),
            max_amount=F.max("amount"),
        ),
        *(estimates[idx].alias(name) for idx, name in enumerate(QUANTILES)),
    )
    return tenant_stats.filter("n_deals > 0")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of deal amounts per tenant. Count, min and max are exact.

    `p50`, `p90` and `p99` are actual amounts of live deals close to those percentiles. Deals without a
    numeric amount are excluded.
    """
    return amount_quantiles(read_history(spark, data_dir))
