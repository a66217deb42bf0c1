"""String helpers and the hashes used for batch ids and tenant directory names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2

from crm_lake.schemas import CHAIN_KEY


def or_empty(text: Column | str) -> Column:
    """Coalesce null to an empty string."""
    return coalesce(text, lit(""))


def batch_id(page_no_col: str = "page_no") -> Column:
    """Return a deterministic batch id for a page, so that a replay overwrites the earlier copy."""
    return sha2(concat_ws("\0", *CHAIN_KEY, col(page_no_col).cast("string")), 256)


def tenant_folder() -> Column:
    """Return a path-safe directory name for the tenant that does not expose its id."""
    return sha2("tenant_id", 256)
