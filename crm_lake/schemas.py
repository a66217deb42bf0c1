"""Shared lake definitions: resources, run statuses, key columns and core table schemas."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXTS = ArrayType(StringType())
BYTES = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(38, 2)
FLAG, TIME = BooleanType(), TimestampType()

# Resource types exposed by the provider API. The first five have a `properties` object.
OBJECT_RESOURCES = ("contacts", "companies", "deals", "tickets", "line_items")
RESOURCES = (*OBJECT_RESOURCES, "engagements", "pipelines", "owners")
MAX_PAGE_SIZE = 100

# Terminal deal stage IDs.
WON, LOST = "closed_won", "closed_lost"

# Run statuses, grouped by their allowed transitions.
LOADING_STATUSES = ("pending", "running")
RESUMABLE_STATUSES = ("paused", "failed")
FINISHED_STATUSES = ("completed", "cancelled", "failed")
STOP_TRANSITIONS = {"pausing": "paused", "cancelling": "cancelled"}
REMOVED = "removed"

# A run extracts resources for one tenant. Each resource is read as a pagination chain, and each page is
# stored as one batch. A feed is a tenant's resource across all runs; watermarks are tracked per feed.
RUN_KEY = ["tenant_id", "scan_id"]
CHAIN_KEY = [*RUN_KEY, "resource"]
PAGE_KEY = [*CHAIN_KEY, "page_no"]
DEAL_PAGE_KEY = [*RUN_KEY, "page_no"]
LISTED_DEAL_KEY = [*DEAL_PAGE_KEY, "deal_id"]
CONTINUATION_KEY = [*LISTED_DEAL_KEY, "assoc_page_no"]
FEED_KEY = ["tenant_id", "resource"]
RECORD_KEY = [*FEED_KEY, "id"]
DEAL_KEY = ["tenant_id", "deal_id"]
COMPANY_KEY = ["tenant_id", "company_id"]
PIPELINE_KEY = ["tenant_id", "pipeline_id"]

# The row that sorts last by these columns is a record's current version.
VERSION_ORDER = ["updated_at", "extracted_at", "batch_id", "payload"]
CURRENT_COLUMNS = [
    *RECORD_KEY,
    "properties",
    "payload",
    "company_ids",
    "archived",
    "scan_id",
    "updated_at",
]


def columns(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by one field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


RUN = columns(tenant_id=TEXT, scan_id=TEXT)
CHAIN = columns(*RUN, resource=TEXT)
LISTED_DEAL = columns(*RUN, page_no=LONG, deal_id=TEXT)

PAGES = columns(*CHAIN, page_no=LONG, request_cursor=TEXT, extracted_at=TIME, body=TEXT)
CONTINUATIONS = columns(
    *LISTED_DEAL, assoc_page_no=LONG, request_cursor=TEXT, fetched_at=TIME, body=TEXT
)
HISTORY = columns(
    id=TEXT,
    resource=TEXT,
    properties=TEXT,
    payload=TEXT,
    company_ids=TEXTS,
    archived=FLAG,
    scan_id=TEXT,
    tenant_id=TEXT,
    updated_at=TIME,
    extracted_at=TIME,
    batch_id=TEXT,
)
RUNS = columns(
    scan_id=TEXT,
    tenant_id=TEXT,
    status=TEXT,
    resources=TEXTS,
    page_size=INT,
    created_at=TIME,
    error=TEXT,
)
COMMITS = columns(
    *CHAIN,
    page_no=LONG,
    n_records=LONG,
    next_cursor=TEXT,
    max_updated_at=TIME,
    committed_at=TIME,
)
WATERMARKS = columns(tenant_id=TEXT, resource=TEXT, watermark_at=TIME)
REMOVALS = columns(scan_id=TEXT, tenant_id=TEXT, requested_at=TIME)
DEFINITIONS = columns(
    tenant_id=TEXT, property=TEXT, label=TEXT, value_type=TEXT, choices=TEXTS
)

# Tenant requests to start a run, and commands to pause, resume or cancel one.
RUN_REQUESTS = columns(
    request_id=LONG,
    scan_id=TEXT,
    tenant_id=TEXT,
    resources=TEXTS,
    type=TEXT,
    page_size=INT,
    requested_at=TIME,
)
RUN_COMMANDS = columns(
    command_id=LONG, scan_id=TEXT, tenant_id=TEXT, command=TEXT, requested_at=TIME
)

# An API call requests one page of a chain, with one response per attempt. Status is null on connection errors.
CALL_KEY = [*CHAIN_KEY, "request_cursor"]
REPLIES = columns(
    *columns(reply_id=LONG),
    *CHAIN,
    request_cursor=TEXT,
    attempt_no=LONG,
    status=INT,
    retry_after=TEXT,
    interval_ms=TEXT,
    replied_at=TIME,
)

# The result of one API request. `error` is set if it failed; `paused` means more pages remain to be fetched.
FETCHED = columns(
    step_no=LONG,
    request_cursor=TEXT,
    fetched_at=TIME,
    body=TEXT,
    next_cursor=TEXT,
    n_records=LONG,
    error=TEXT,
    paused=FLAG,
)

REPORT = columns(
    tenant_id=TEXT,
    deal_id=TEXT,
    deal_name=TEXT,
    amount=DOUBLE,
    deal_stage=TEXT,
    pipeline_id=TEXT,
    pipeline_name=TEXT,
    company_id=TEXT,
    company_name=TEXT,
    company_domain=TEXT,
)
