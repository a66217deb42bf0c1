"""Captured provider API responses, the input to every load."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crm_lake.operators.records import filter_resources
from crm_lake.operators.runs import filter_by_values
from crm_lake.schemas import CHAIN_KEY, DEAL_PAGE_KEY, PAGE_KEY, RESOURCES
from crm_lake.sources.catalog import API_PAGES, ASSOCIATION_PAGES
from crm_lake.sources.lake import read_tables


def validate_resources(resources: Sequence[str] | str) -> list[str]:
    """Return the resource names as a list. Raise ValueError for empty input or unknown or duplicate names."""
    names = [resources] if isinstance(resources, str) else list(resources)
    if not names or any(name not in RESOURCES for name in names):
        raise ValueError(f"Resources must be among {', '.join(RESOURCES)}; got {names}")
    if len(set(names)) < len(names):
        raise ValueError(f"Resources must not repeat; got {names}")
    return names


@dataclass(frozen=True)
class Capture:
    """List endpoint pages and the continuation pages of their deal-company associations."""

    pages: DataFrame
    continuations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Capture":
        return cls(*read_tables(spark, data_dir, API_PAGES, ASSOCIATION_PAGES))

    def only(
        self,
        tenant_id: str | None = None,
        scan_id: str | None = None,
        resources: Sequence[str] | None = None,
    ) -> "Capture":
        """Filter the capture by any combination of tenant, run and resources."""
        pages = filter_by_values(self.pages, tenant_id=tenant_id, scan_id=scan_id)
        if resources is not None:
            pages = filter_resources(pages, *validate_resources(resources))
        return Capture(
            pages,
            filter_by_values(self.continuations, tenant_id=tenant_id, scan_id=scan_id),
        )

    def chains(self) -> DataFrame:
        """Return the distinct chain keys (tenant, run and resource) of the captured pages."""
        return self.pages.select(*CHAIN_KEY).distinct()

    def page_keys(self) -> DataFrame:
        """Return the distinct page keys, so that pages can be selected without reading their bodies."""
        return self.pages.select(*PAGE_KEY).distinct()

    def chosen(self, keys: DataFrame) -> "Capture":
        """Filter the capture to the pages in `keys`, adding any extra columns of `keys` to each page.

        Joining on the page key rather than chain or tenant avoids skew, and lets downstream steps
        reuse a single shuffle of the bodies. Only the matching continuations are kept, so that
        a small load does not parse those of the whole capture.
        """
        continuations = self.continuations.join(
            filter_resources(keys, "deals"), DEAL_PAGE_KEY, "left_semi"
        )
        return Capture(self.pages.join(keys, PAGE_KEY), continuations)
