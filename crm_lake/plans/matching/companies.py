"""Group companies by shared deals and detect duplicate companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
)

from crm_lake.functions.numbers import money_sum, or_zero
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.components import with_components
from crm_lake.operators.records import live_records
from crm_lake.operators.similarity import self_join_pairs, find_similar_pairs
from crm_lake.operators.skew import skew_safe_join
from crm_lake.plans.deals.sales import get_deals_with_amounts
from crm_lake.schemas import COMPANY_KEY
from crm_lake.sources.lake import read_history
from crm_lake.sources.scratch import materialize


def group_companies(history: DataFrame) -> DataFrame:
    """Find connected components of live companies linked by live deals, and aggregate deals per group.

    Each deal links its companies to the one with the smallest id and counts towards that company's group.
    """
    companies = materialize(
        live_records(history, "companies", "company_id").select(*COMPANY_KEY)
    )
    # The collected set is bounded: it is a subset of the `company_ids` array already in the deal's row.
    deals = materialize(
        get_deals_with_amounts(history)
        .withColumn("company_id", explode("company_ids"))
        .join(companies, COMPANY_KEY, "left_semi")
        .groupBy("tenant_id", "deal_id", "amount")
        .agg(collect_set("company_id").alias("members"))
        .withColumn("company_id", array_min("members"))
    )
    edges = deals.select(
        "tenant_id", *alias_columns(a=explode("members"), b=col("company_id"))
    )
    components = with_components(companies, "company_id", edges)
    group_key = ["tenant_id", "group_id"]
    totals = deals.join(components, COMPANY_KEY).groupBy(*group_key)
    totals = totals.agg(
        *alias_columns(group_deals=count("*"), group_amount=money_sum("amount"))
    )
    result = transform_columns(
        skew_safe_join(components, totals, group_key),
        or_zero,
        "group_deals",
        "group_amount",
    )
    return result.select(
        *COMPANY_KEY, "group_id", "group_size", "group_deals", "group_amount"
    )


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies linked by shared deals and total each group's deal value without double counting.

    Return one row per live company, with its group's smallest company id as `group_id`. Companies are
    linked transitively through live deals, so a group often represents one corporate family.
    """
    return group_companies(read_history(spark, data_dir))


def match_by_name(history: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of live companies within a tenant whose normalized names meet the similarity threshold.

    Only distinct names are compared, each represented by its smallest company id. Matches are then
    joined back to all companies with those names.
    """
    normalized_name = trim(regexp_replace(lower("name"), " +", " "))
    companies = live_records(history, "companies", "id", name="name")
    companies = companies.select(
        "tenant_id", "id", normalized_name.alias("text")
    ).filter(length("text") >= 3)
    join_key = ["tenant_id", "text"]
    companies = materialize(companies)
    distinct_names = companies.groupBy(*join_key).agg(F.min("id").alias("name_id"))
    company_names = materialize(
        skew_safe_join(companies, distinct_names, join_key, "inner")
    )

    fuzzy_matches = find_similar_pairs(company_names.filter("id = name_id"), threshold)
    for side in "ab":
        id_lookup = company_names.select("tenant_id", col("name_id").alias(side), "id")
        fuzzy_matches = (
            fuzzy_matches.join(id_lookup, ["tenant_id", side])
            .withColumn(side, col("id"))
            .drop("id")
        )
    exact_matches = self_join_pairs(company_names, ["tenant_id", "name_id"]).select(
        "tenant_id", *alias_columns(a=col("a.id"), b=col("b.id"), similarity=lit(1.0))
    )
    ordered_id_cols = alias_columns(
        company_a=least("a", "b"), company_b=greatest("a", "b")
    )
    return fuzzy_matches.unionByName(exact_matches).select(
        "tenant_id", *ordered_id_cols, "similarity"
    )


def similar_companies(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find likely duplicate companies by the trigram similarity of their names.

    Case and extra spaces are ignored. `similarity` is the Jaccard similarity of the two names' trigrams.
    Return every pair within a tenant that scores at least `threshold`.
    """
    return match_by_name(read_history(spark, data_dir), threshold)
