"""Sales totals and forecasts. Amounts are summed as exact decimals, counting each deal once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    min_by,
    posexplode,
    size,
    try_divide,
    try_parse_json,
    when,
)

from crm_lake.functions.json_values import array_at, text_at
from crm_lake.functions.numbers import as_money, as_number, money_sum, or_zero
from crm_lake.functions.text import or_empty
from crm_lake.functions.times import parse_timestamp, utc_month
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.ordered import OrderedGroups, row_number
from crm_lake.operators.records import (
    is_open_stage,
    live_records,
    live_rows,
    filter_resources,
)
from crm_lake.operators.skew import skew_safe_join
from crm_lake.plans.deals.report import select_pipeline_names
from crm_lake.schemas import COMPANY_KEY, PIPELINE_KEY, WON
from crm_lake.sources.lake import read_history

_STAGE_KEY = [*PIPELINE_KEY, "deal_stage"]


def get_deals_with_amounts(history: DataFrame, **properties: str) -> DataFrame:
    """Return live deals with `deal_stage`, a decimal `amount`, and any extra properties as strings."""
    deals = live_records(
        history,
        "deals",
        "deal_id",
        deal_stage="dealstage",
        amount="amount",
        **properties,
    )
    return transform_columns(deals, as_money, "amount")


def totals_by_stage(history: DataFrame) -> DataFrame:
    """Count and sum live deals per pipeline and stage. Pipeline names are joined after aggregation."""
    deals = get_deals_with_amounts(history, pipeline_id="pipeline")
    totals = (
        transform_columns(deals, or_empty, "pipeline_id", "deal_stage")
        .groupBy(*_STAGE_KEY)
        .agg(
            *alias_columns(
                n_deals=count("*"),
                n_priced=count("amount"),
                total_amount=money_sum("amount"),
            )
        )
        .join(select_pipeline_names(live_rows(history)), PIPELINE_KEY, "left")
    )
    totals = transform_columns(totals, or_empty, "pipeline_name")
    return totals.select(
        *_STAGE_KEY, "pipeline_name", "n_deals", "n_priced", "total_amount"
    )


def deal_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total deals by sales pipeline and stage, counting each deal once.

    Summing the deal report instead would count a deal once per company. `n_priced` is the number of
    deals that have an amount, which indicates how complete the total is.
    """
    return totals_by_stage(read_history(spark, data_dir))


def totals_by_company(history: DataFrame) -> DataFrame:
    """Compute each live company's deal count, allocated won and open amounts, and rank within its tenant."""
    deals = get_deals_with_amounts(history).withColumn(
        "company_ids", array_distinct("company_ids")
    )
    allocations = deals.withColumn(
        "share", F.round(try_divide("amount", size("company_ids")), 2)
    )
    metrics = {
        "n_deals": count("*"),
        "won_amount": money_sum(when(col("deal_stage") == WON, col("share"))),
        "open_amount": money_sum(when(is_open_stage("deal_stage"), col("share"))),
    }
    deal_companies = allocations.withColumn("company_id", explode("company_ids"))
    totals = deal_companies.groupBy(*COMPANY_KEY).agg(*alias_columns(**metrics))
    companies = live_records(history, "companies", "company_id", company_name="name")
    companies = companies.select(
        *COMPANY_KEY, or_empty("company_name").alias("company_name")
    )
    ranking = OrderedGroups.of(
        transform_columns(
            companies.join(totals, COMPANY_KEY, "left"), or_zero, *metrics
        ),
        ["tenant_id"],
        [desc("won_amount"), "company_id"],
        sized_by=filter_resources(history, "companies"),
    )
    return ranking.with_columns(won_rank=row_number()).rows()


def company_deal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tenant's companies by won amount, allocating each deal across its companies.

    A deal's amount is split evenly among its distinct companies, rounded to the cent. Every live company
    has a row with its allocated won and open amounts.
    """
    return totals_by_company(read_history(spark, data_dir))


def get_stage_probabilities(history: DataFrame) -> DataFrame:
    """Return the win `probability` of each live pipeline's stages, keeping the first of any duplicate stage ids."""
    stages = live_records(history, "pipelines", "pipeline_id").select(
        *PIPELINE_KEY,
        posexplode(array_at(try_parse_json("payload"), "$.stages")).alias(
            "place", "stage"
        ),
    )
    probability = as_number(text_at("stage", "$.metadata.probability"))
    valid_probability = when(probability.between(0, 1), probability)
    by_stage = stages.groupBy(
        *PIPELINE_KEY, text_at("stage", "$.id").alias("deal_stage")
    )
    return by_stage.agg(min_by(valid_probability, "place").alias("probability"))


def forecast_by_month(history: DataFrame) -> DataFrame:
    """Aggregate open deals by pipeline and close month, with unweighted and probability-weighted totals."""
    deals = get_deals_with_amounts(
        history, pipeline_id="pipeline", close_date="closedate"
    )
    deals = deals.filter(is_open_stage("deal_stage")).withColumn(
        "close_month", utc_month(parse_timestamp(col("close_date")))
    )
    deals = transform_columns(deals, or_empty, "pipeline_id", "close_month")
    weighted_amount = col("amount") * col("probability")
    return (
        skew_safe_join(deals, get_stage_probabilities(history), _STAGE_KEY)
        .groupBy(*PIPELINE_KEY, "close_month")
        .agg(
            *alias_columns(
                n_deals=count("*"),
                total_amount=money_sum("amount"),
                n_weighted=count(weighted_amount),
                weighted_amount=F.sum(weighted_amount),
            )
        )
    )


def weighted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue by close month, weighting each open deal by its stage's probability.

    Probabilities come from the stages of the deal's own sales pipeline. Deals missing an amount or a
    probability are excluded from `weighted_amount`. Deals without a valid close date are grouped under ''.
    """
    return forecast_by_month(read_history(spark, data_dir))
