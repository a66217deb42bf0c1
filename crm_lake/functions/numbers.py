"""Helpers for numbers and monetary amounts, which the provider sends as free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from crm_lake.schemas import MONEY

# Spark's own cast also accepts padding, "NaN", "12d" and hexadecimal, none of which is a valid amount.
NUMBER_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
MONEY_LIMIT = 1e15
MONEY_TYPE = "decimal(18,2)"


def as_number(text: Column) -> Column:
    """Parse a string as a finite double; null if invalid."""
    number = when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def as_money(text: Column) -> Column:
    """Parse a string as a decimal rounded to cents, half away from zero; null if invalid or out of range."""
    magnitude = F.abs(text.try_cast("double"))
    # Treat tiny values as 0: rounding 1e-999999999 as a decimal would expand all of its zeros.
    amount_text = when(magnitude < 0.001, lit("0")).when(magnitude < MONEY_LIMIT, text)
    return when(text.rlike(NUMBER_PATTERN), amount_text).try_cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly; null if there are none."""
    return F.sum(amount).cast(MONEY)


def or_zero(value: Column | str) -> Column:
    """Coalesce a null count or sum to 0."""
    return coalesce(value, lit(0))
