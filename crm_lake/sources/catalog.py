"""Catalog of all lake tables, with their schemas, keys and file layouts."""

from crm_lake import schemas
from crm_lake.schemas import (
    BYTES,
    CHAIN,
    CHAIN_KEY,
    CONTINUATION_KEY,
    DEAL_KEY,
    DOUBLE,
    FEED_KEY,
    FLAG,
    HISTORY,
    LISTED_DEAL_KEY,
    LONG,
    MONEY,
    PAGE_KEY,
    RECORD_KEY,
    RUN,
    RUN_KEY,
    TEXT,
    TEXTS,
    TIME,
    VERSION_ORDER,
    columns,
)
from crm_lake.sources.table import TableSpec

# Captured responses and stored records

API_PAGES = TableSpec("api_pages", schemas.PAGES, PAGE_KEY)
ASSOCIATION_PAGES = TableSpec(
    "association_pages", schemas.CONTINUATIONS, CONTINUATION_KEY
)
PROPERTY_DEFINITIONS = TableSpec(
    "property_definitions", schemas.DEFINITIONS, ["tenant_id", "property"]
)
RECORD_HISTORY = TableSpec(
    "record_history",
    HISTORY,
    ["batch_id"],
    folders=["resource"],
    order=["tenant_id", "id"],
    locators=CHAIN_KEY,
)

# Sync state

SCAN_RUNS = TableSpec("scan_runs", schemas.RUNS, ["scan_id"])
PAGE_COMMITS = TableSpec("page_commits", schemas.COMMITS, PAGE_KEY)
SYNC_WATERMARKS = TableSpec("sync_watermarks", schemas.WATERMARKS, FEED_KEY)
RUN_REMOVALS = TableSpec("run_removals", schemas.REMOVALS, RUN_KEY)
RUN_WATERMARKS = TableSpec(
    "run_watermarks", columns(*CHAIN, watermark_at=TIME), CHAIN_KEY
)
CHECKPOINTS = TableSpec(
    "checkpoints",
    columns(
        *CHAIN,
        n_pages=LONG,
        n_records=LONG,
        next_cursor=TEXT,
        watermark_at=TIME,
        high_water_at=TIME,
        outcome=TEXT,
        fault=TEXT,
    ),
    CHAIN_KEY,
)
REFUSED_RUNS = TableSpec("refused_runs", columns(*RUN, owned_resources=TEXTS), RUN_KEY)

# Logs written by external systems (read-only for jobs)

RUN_REQUESTS = TableSpec("run_requests", schemas.RUN_REQUESTS, ["request_id"])
RUN_COMMANDS = TableSpec("run_commands", schemas.RUN_COMMANDS, ["command_id"])
PROVIDER_REPLIES = TableSpec("provider_replies", schemas.REPLIES, ["reply_id"])

# Responses staged for loading, and quarantined input

FETCHED_PAGES = TableSpec("fetched_pages", columns(*CHAIN, *schemas.FETCHED), CHAIN_KEY)
FETCHED_CONTINUATIONS = TableSpec(
    "fetched_continuations",
    columns(*schemas.LISTED_DEAL, *schemas.FETCHED),
    LISTED_DEAL_KEY,
)
QUARANTINED_PAGES = TableSpec(
    "quarantined_pages", columns(*schemas.PAGES, verdict=TEXT), PAGE_KEY
)
QUARANTINED_RECORDS = TableSpec(
    "quarantined_records",
    columns(
        *CHAIN,
        page_no=LONG,
        pos=LONG,
        id=TEXT,
        reason=TEXT,
        time_text=TEXT,
        record_json=TEXT,
    ),
    [*PAGE_KEY, "pos"],
)

# Alternative representations of the record history

LANDING_FOLDERS = ["resource", "year", "month", "tenant"]
LANDING = TableSpec(
    "landing",
    columns(*HISTORY, year=TEXT, month=TEXT, tenant=TEXT),
    ["batch_id"],
    folders=LANDING_FOLDERS,
    cluster=LANDING_FOLDERS,
    order=["tenant_id", "id"],
)
LOADED_HISTORY = TableSpec(
    "loaded_history",
    columns(*HISTORY, updated_text=TEXT, extracted_text=TEXT),
    ["batch_id"],
)
COMPACTED_HISTORY = TableSpec(
    "compacted_history",
    columns(*HISTORY, n_loads=LONG, first_extracted_at=TIME),
    [*RECORD_KEY, *VERSION_ORDER],
    order=RECORD_KEY,
)
EXPIRED_HISTORY = TableSpec(
    "expired_history",
    columns(*HISTORY, digest=BYTES),
    [*RECORD_KEY, "updated_at", "extracted_at", "batch_id", "digest"],
)
CURRENT_RECORDS = TableSpec("current_records", HISTORY, RECORD_KEY, order=RECORD_KEY)
RECORD_SKETCHES = TableSpec(
    "record_sketches",
    columns(resource=TEXT, month=TEXT, n_rows=LONG, records=BYTES),
    ["resource", "month"],
)

# Model registry: the path of each model's latest version, with its test score and a naive baseline score

MODELS = TableSpec(
    "models",
    columns(
        model=TEXT,
        path=TEXT,
        metric=TEXT,
        n_test=LONG,
        score=DOUBLE,
        naive_score=DOUBLE,
    ),
    ["model"],
)

# Tables maintained by streaming jobs

DEAL_REPORT = TableSpec(
    "deal_report", schemas.REPORT, DEAL_KEY, order=DEAL_KEY, locators=["tenant_id"]
)
DEAL_REPORT_RECORDS = TableSpec(
    "deal_report_records",
    columns(
        tenant_id=TEXT,
        resource=TEXT,
        id=TEXT,
        properties=TEXT,
        company_ids=TEXTS,
        archived=FLAG,
    ),
    RECORD_KEY,
    order=["resource", "tenant_id", "id"],
    locators=["tenant_id"],
)
DEAL_CONTRIBUTIONS = TableSpec(
    "deal_contributions",
    columns(
        tenant_id=TEXT, deal_id=TEXT, deal_stage=TEXT, n_deals=LONG, total_amount=MONEY
    ),
    DEAL_KEY,
    order=DEAL_KEY,
    locators=DEAL_KEY,
)
STAGE_TOTALS = TableSpec(
    "stage_totals",
    columns(
        tenant_id=TEXT,
        deal_stage=TEXT,
        n_deals=LONG,
        total_amount=MONEY,
        micro_batch=LONG,
    ),
    ["tenant_id", "deal_stage"],
    order=["tenant_id"],
    locators=["tenant_id"],
)
LOAD_RATE = TableSpec(
    "load_rate",
    columns(
        window_start=TIME,
        resource=TEXT,
        n_pages=LONG,
        n_empty_pages=LONG,
        n_chains_ended=LONG,
        n_records=LONG,
    ),
    ["window_start", "resource"],
)
_SESSION_SCHEMA = columns(
    *RUN, started_at=TIME, ended_at=TIME, n_pages=LONG, n_records=LONG
)
LOAD_SLOTS = TableSpec(
    "load_slots",
    columns(*_SESSION_SCHEMA, slot=LONG),
    [*RUN_KEY, "slot"],
    order=RUN_KEY,
    locators=RUN_KEY,
)
LOAD_SESSIONS = TableSpec(
    "load_sessions", _SESSION_SCHEMA, RUN_KEY, order=RUN_KEY, locators=RUN_KEY
)
SEEN_COMMITS = TableSpec(
    "seen_commits", schemas.COMMITS, PAGE_KEY, order=RUN_KEY, locators=RUN_KEY
)
RUN_PROGRESS = TableSpec(
    "run_progress",
    columns(
        *CHAIN,
        n_pages=LONG,
        n_records=LONG,
        next_cursor=TEXT,
        done=FLAG,
        high_water_at=TIME,
        n_waiting=LONG,
    ),
    CHAIN_KEY,
)

# Job input tables.
CORE_TABLES = (
    RECORD_HISTORY,
    API_PAGES,
    ASSOCIATION_PAGES,
    SCAN_RUNS,
    PAGE_COMMITS,
    SYNC_WATERMARKS,
    RUN_REMOVALS,
    PROPERTY_DEFINITIONS,
)
# Tables that can be stored separately from the records, in a state directory.
STATE_TABLES = (
    SCAN_RUNS,
    PAGE_COMMITS,
    SYNC_WATERMARKS,
    RUN_REMOVALS,
    RUN_WATERMARKS,
    CHECKPOINTS,
    REFUSED_RUNS,
)
ALL_TABLES = (
    *CORE_TABLES,
    *(RUN_WATERMARKS, CHECKPOINTS, REFUSED_RUNS),
    *(RUN_REQUESTS, RUN_COMMANDS, PROVIDER_REPLIES),
    *(FETCHED_PAGES, FETCHED_CONTINUATIONS, QUARANTINED_PAGES, QUARANTINED_RECORDS),
    *(
        LANDING,
        LOADED_HISTORY,
        COMPACTED_HISTORY,
        EXPIRED_HISTORY,
        CURRENT_RECORDS,
        RECORD_SKETCHES,
        MODELS,
    ),
    *(DEAL_REPORT, DEAL_REPORT_RECORDS, DEAL_CONTRIBUTIONS, STAGE_TOTALS),
    *(LOAD_RATE, LOAD_SLOTS, LOAD_SESSIONS, SEEN_COMMITS, RUN_PROGRESS),
)
