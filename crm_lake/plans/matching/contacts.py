"""Match contacts to companies and cluster duplicate contacts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    substring_index,
    trim,
    unix_millis,
    when,
)

from crm_lake.functions.numbers import or_zero
from crm_lake.operators.columns import transform_columns, alias_columns
from crm_lake.operators.components import with_components
from crm_lake.operators.records import live_records
from crm_lake.operators.skew import skew_safe_join
from crm_lake.sources.lake import read_history
from crm_lake.sources.scratch import materialize

MIN_PHONE_DIGITS = 7


def _normalize_text(col_name: str) -> Column:
    return lower(trim(col_name))


def match_by_domain(history: DataFrame) -> DataFrame:
    """Match each live contact to the most recently updated live company with its email domain, if any.

    Companies are deduplicated by domain first, so shared domains do not cause join fan-out.
    """
    join_key = ["tenant_id", "email_domain"]
    email_domain = nullif(substring_index(_normalize_text("email"), "@", -1), lit(""))
    contacts = live_records(
        history, "contacts", "contact_id", email="email"
    ).withColumn("email_domain", when(col("email").contains("@"), email_domain))
    companies = live_records(
        history, "companies", "company_id", company_name="name", domain="domain"
    ).withColumn(
        "email_domain", regexp_replace(_normalize_text("domain"), r"^www\.", "")
    )
    latest_first = struct(
        (-unix_millis("updated_at")).alias("age"), "company_id", "company_name"
    )
    domains = companies.groupBy(*join_key).agg(
        *alias_columns(n_candidates=count("*"), best=F.min(latest_first))
    )
    matches = transform_columns(
        skew_safe_join(contacts, domains, join_key), or_zero, "n_candidates"
    )
    return matches.select(
        "tenant_id",
        "contact_id",
        "email_domain",
        "n_candidates",
        "best.company_id",
        "best.company_name",
    )


def contact_company_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link contacts to companies by email domain, since contacts have no company ids.

    Return one row per live contact. If several companies share its domain, the most recently updated
    one is chosen, and `n_candidates` indicates how ambiguous the match is.
    """
    return match_by_domain(read_history(spark, data_dir))


def cluster_contacts(history: DataFrame) -> DataFrame:
    """Find connected components of live contacts that share a valid email or phone number.

    Each contact is linked only to the smallest contact id with the same email or phone. A placeholder
    number shared by millions of contacts therefore adds one edge per contact rather than one per pair.
    """
    contacts = live_records(
        history, "contacts", "contact_id", email="email", phone="phone"
    )
    digits = regexp_replace("phone", "[^0-9]+", "")
    # Emails contain '@' and normalized phones contain only digits, so the two identifier types never collide.
    identifiers = array(
        when(col("email").contains("@"), _normalize_text("email")),
        when(length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    contacts = materialize(
        contacts.select("tenant_id", "contact_id", identifiers.alias("handles"))
    )
    join_key = ["tenant_id", "handle"]
    exploded = contacts.select(
        "tenant_id", *alias_columns(a=col("contact_id"), handle=explode("handles"))
    )
    exploded = exploded.filter(col("handle").isNotNull())
    shared = (
        exploded.groupBy(*join_key)
        .agg(*alias_columns(b=F.min("a"), holders=count("*")))
        .filter("holders > 1")
    )
    clusters = with_components(
        contacts, "contact_id", skew_safe_join(exploded, shared, join_key, "inner")
    )
    cluster_cols = alias_columns(
        cluster_id=col("group_id"), cluster_size=col("group_size")
    )
    return clusters.select("tenant_id", "contact_id", *cluster_cols)


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate contacts, linking them transitively by shared emails or phone numbers.

    Emails are trimmed and lowercased, and phones are reduced to digits. Return one row per live contact,
    with its cluster's smallest contact id. A very large cluster suggests a placeholder phone number.
    """
    return cluster_contacts(read_history(spark, data_dir))
