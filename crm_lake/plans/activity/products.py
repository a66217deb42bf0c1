"""Revenue by product, from line items."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from crm_lake.functions.numbers import as_money, money_sum
from crm_lake.functions.text import or_empty
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.records import live_records
from crm_lake.sources.lake import read_history

TOLERANCE = Decimal("0.01")


def revenue_by_product(history: DataFrame) -> DataFrame:
    """Total live line items per product, pre-aggregating by name to find the most frequent name in one pass."""
    product_key = ["tenant_id", "product_id"]
    numeric_fields = {"quantity": "quantity", "price": "price", "amount": "amount"}
    items = live_records(
        history,
        "line_items",
        "id",
        product_id="hs_product_id",
        name="name",
        **numeric_fields
    )
    items = transform_columns(
        transform_columns(items, as_money, *numeric_fields), or_empty, "product_id"
    )
    amount_diff = F.abs(col("amount") - col("quantity") * col("price"))
    by_name = items.groupBy(*product_key, "name").agg(
        *alias_columns(
            n_lines=count("*"),
            quantity=F.sum("quantity"),
            amount=F.sum("amount"),
            n_mismatched=count_if(amount_diff > lit(TOLERANCE)),
        )
    )
    name_sort_key = struct((-col("n_lines")).alias("rarity"), "name")
    return by_name.groupBy(*product_key).agg(
        *alias_columns(
            product_name=F.min(when(col("name") != "", name_sort_key))["name"],
            n_lines=F.sum("n_lines"),
            total_quantity=money_sum("quantity"),
            total_amount=money_sum("amount"),
            n_mismatched=F.sum("n_mismatched"),
        )
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total line items by product, and count those whose amount does not match quantity times price.

    A mismatch is a difference of more than one cent, which suggests a discount or a data entry error.
    There are no product records, so each product takes the most frequent name among its line items.
    """
    return revenue_by_product(read_history(spark, data_dir))
