"""Persistent catalog views of the history, current records and deal report, shared across sessions.

Persistent views are stored as SQL text, so these reimplement `Table.read` and `build_report` in SQL. They
reference the history's directories rather than specific revisions, and read its commit log on every query.
Later loads are therefore visible immediately, without a refresh, and partial writes are never visible.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crm_lake.functions.json_values import ESCAPE_NUMBERS, UNESCAPE_NUMBERS
from crm_lake.functions.numbers import NUMBER_PATTERN
from crm_lake.functions.times import timestamp_literal
from crm_lake.plans.deals.report import CURRENT_VIEW, HISTORY_VIEW, REPORT_VIEW
from crm_lake.plans.defaults import LAST_SNAPSHOT
from crm_lake.schemas import CURRENT_COLUMNS, HISTORY, RECORD_KEY, VERSION_ORDER
from crm_lake.sources.files import Folder
from crm_lake.sources.lake import Lake, read_history
from crm_lake.sources.table import Table, create_empty_df

_HISTORY_SQL = """
    WITH log AS (
        SELECT try_cast(left(value, 10) AS BIGINT) AS revision, substring(value, 12) AS kind
        FROM (SELECT value FROM text.`{path}/log` UNION SELECT explode(split('{markers}', ' ')))
        WHERE value RLIKE '^[0-9]+[.][a-z]+$'
    ), bounds AS (
        SELECT *, coalesce(max(if(kind = 'rewrite', revision, NULL)) OVER (), min(revision) OVER ()) AS oldest,
               coalesce(max(if(kind = 'fold', revision, NULL)) OVER (), 0) AS folded
        FROM log
    ), live AS (
        SELECT revision, kind FROM bounds
        WHERE revision = oldest OR revision > oldest AND (revision >= folded OR kind = 'origin')
    ), held AS (
        SELECT {columns}, revision FROM parquet.`{path}/rows` LEFT SEMI JOIN live USING (revision) {adopted}
    ), retired AS (
        SELECT batch_id, if(kind = 'origin', 1, revision) AS revision
        FROM parquet.`{path}/retired` JOIN live USING (revision)
    )
    SELECT {columns} FROM held
    LEFT ANTI JOIN retired ON held.batch_id = retired.batch_id AND held.revision < retired.revision
"""
_IMPORTED_ROWS_SQL = """
    UNION ALL SELECT {columns}, 0 FROM parquet.`{path}` WHERE (SELECT bool_or(kind = 'origin') FROM live)
"""
_TO_UTC_SQL = "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {}))"
_CURRENT_SQL = f"""
    SELECT {", ".join(CURRENT_COLUMNS)}
    FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(RECORD_KEY)}
                                       ORDER BY {" DESC, ".join(VERSION_ORDER)} DESC) AS place
          FROM {{database}}.{HISTORY_VIEW})
    WHERE place = 1
"""
_REPORT_SQL = """
    WITH live AS (
        SELECT tenant_id, resource, id, company_ids, from_json({shielded}, 'map<string,string>') AS fields
        FROM {current} WHERE NOT archived
    ), deals AS (
        SELECT tenant_id, id AS deal_id, {dealname} AS deal_name, {dealstage} AS deal_stage, {pipeline} AS pipeline_id,
               if({amount} RLIKE r'{number}', try_cast({amount} AS DOUBLE), NULL) AS amount,
               explode(if(size(company_ids) > 0, company_ids, array(''))) AS company_id
        FROM live WHERE resource = 'deals'
    ), pipelines AS (
        SELECT tenant_id, id AS pipeline_id, {label} AS label FROM live WHERE resource = 'pipelines'
    ), companies AS (
        SELECT tenant_id, id AS company_id, {name} AS name, {domain} AS domain FROM live WHERE resource = 'companies'
    )
    SELECT tenant_id, deal_id, deal_name, if(abs(amount) < double('inf'), amount, NULL) AS amount, deal_stage,
           pipeline_id, coalesce(label, '') AS pipeline_name,
           company_id, coalesce(name, '') AS company_name, coalesce(domain, '') AS company_domain
    FROM deals LEFT JOIN pipelines USING (tenant_id, pipeline_id) LEFT JOIN companies USING (tenant_id, company_id)
"""
_REPORTED_PROPERTIES = (
    "dealname",
    "amount",
    "dealstage",
    "pipeline",
    "label",
    "name",
    "domain",
)
_ROW_COUNTS_SQL = f"""
    SELECT :phase AS phase, tenant_id, stored_rows, current_rows, coalesce(report_rows, 0) AS report_rows,
           coalesce(named_rows, 0) AS named_rows, newest_extracted_at
    FROM (SELECT tenant_id, count(*) AS stored_rows, max(extracted_at) AS newest_extracted_at
          FROM {HISTORY_VIEW} GROUP BY tenant_id)
    JOIN (SELECT tenant_id, count(*) AS current_rows FROM {CURRENT_VIEW} GROUP BY tenant_id) USING (tenant_id)
    LEFT JOIN (SELECT tenant_id, count(*) AS report_rows, count_if(company_name != '') AS named_rows
               FROM {REPORT_VIEW} GROUP BY tenant_id) USING (tenant_id)
"""


def _escape_backticks(name: str) -> str:
    return name.replace("`", "``")


def _regexp_replace_sql(expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({expr}, r'{pattern}', r'{replacement}')"


def _build_history_sql(history: Table) -> str:
    spark, imported_sql = history.spark, ""
    # Spark needs a file to infer a directory's schema, so write empty ones under a revision that is never committed.
    empty_df = create_empty_df(spark, HISTORY)
    empty_df.drop("resource").write.mode("ignore").parquet(
        f"{history.path}/rows/revision=-1/resource=none"
    )
    empty_df.select("batch_id").write.mode("ignore").parquet(
        f"{history.path}/retired/revision=-1"
    )
    Folder(spark, f"{history.path}/log").create()
    if origin := history.origin():
        dtypes = dict(spark.read.parquet(origin).dtypes)
        column_exprs = (
            _TO_UTC_SQL.format(name) if dtypes[name] == "timestamp_ntz" else name
            for name in HISTORY.names
        )
        imported_sql = _IMPORTED_ROWS_SQL.format(
            columns=", ".join(column_exprs), path=_escape_backticks(origin)
        )
    path = _escape_backticks(Folder(spark, history.path).absolute_path())
    markers = " ".join(history.live_markers())
    return _HISTORY_SQL.format(
        path=path,
        markers=markers,
        columns=", ".join(HISTORY.names),
        adopted=imported_sql,
    )


def _build_report_sql(database: str) -> str:
    fields = {name: f"fields['{name}']" for name in _REPORTED_PROPERTIES}
    exprs = {
        name: f"coalesce({_regexp_replace_sql(field, *UNESCAPE_NUMBERS)}, '')"
        for name, field in fields.items()
    }
    escaped = _regexp_replace_sql("properties", *ESCAPE_NUMBERS)
    return _REPORT_SQL.format(
        current=f"{database}.{CURRENT_VIEW}",
        shielded=escaped,
        number=NUMBER_PATTERN,
        **exprs,
    )


def publish_lake_views(
    spark: SparkSession, lake_dir: str, database: str = "crm"
) -> DataFrame:
    """Create a lake's `record_history`, `current_records` and `deal_report` views in a catalog database.

    Any session using the catalog can query them and sees all later loads. Views store no data, so
    republishing is always safe. It is only needed if the history later imports files, or those files are deleted.
    """
    lake = Lake(spark, lake_dir)
    quoted_db = f"`{_escape_backticks(database)}`"
    views = {
        HISTORY_VIEW: _build_history_sql(lake.history),
        CURRENT_VIEW: _CURRENT_SQL.format(database=quoted_db),
        REPORT_VIEW: _build_report_sql(quoted_db),
    }
    location = Folder(spark, f"{lake.root}/catalog").absolute_path()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION :location",
        args={"location": location},
    )
    for name, statement in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted_db}.{name} AS {statement}")
    return (
        spark.sql(f"SHOW VIEWS IN {quoted_db}")
        .filter("NOT isTemporary")
        .drop("isTemporary")
    )


def publish_lasting_views(
    spark: SparkSession, data_dir: str, cutoff: datetime | str = LAST_SNAPSHOT
) -> DataFrame:
    """Run `publish_lake_views` on a scratch lake, and count the rows other sessions see before and after a load.

    The lake is seeded with history extracted before `cutoff`. Views are published once, then the rest is appended.
    """
    history = read_history(spark, data_dir)
    lake = Lake(spark)
    database = f"crm_trial_{uuid.uuid4().hex}"
    is_before_cutoff = col("extracted_at") < timestamp_literal(cutoff)
    counts_path = f"{lake.root}/readings"

    def write_counts_from_new_session(phase: str) -> None:
        session = spark.newSession()
        session.catalog.setCurrentDatabase(database)
        session.sql(_ROW_COUNTS_SQL, args={"phase": phase}).write.mode(
            "append"
        ).parquet(counts_path)

    lake.history.append(history.filter(is_before_cutoff))
    publish_lake_views(spark, lake.root, database)
    write_counts_from_new_session("before")
    lake.history.append(history.filter(~is_before_cutoff))
    write_counts_from_new_session("after")
    return spark.read.parquet(counts_path)
