"""The provider API's list endpoint for each resource."""

from dataclasses import dataclass

from crm_lake.schemas import MAX_PAGE_SIZE


@dataclass(frozen=True)
class Endpoint:
    """A list endpoint's path, query parameters and pagination settings."""

    path: str
    properties: tuple[str, ...] = ()
    associations: str | None = None
    cursor_parameter: str = "after"
    takes_page_size: bool = True
    archived: bool = False


# Endpoint key for a tenant's deal property definitions, which are not one of the `RESOURCES`.
DEAL_PROPERTIES = "deal_properties"

# Paths, property names and pagination parameters, as defined by the provider.
ENDPOINTS = {
    "contacts": Endpoint(
        "/crm/v3/objects/contacts",
        ("firstname", "lastname", "email", "phone", "company", "lastmodifieddate"),
    ),
    "companies": Endpoint(
        "/crm/v3/objects/companies",
        ("name", "domain", "industry", "hs_lastmodifieddate"),
    ),
    "deals": Endpoint(
        "/crm/v3/objects/deals",
        ("dealname", "amount", "dealstage", "pipeline", "hs_lastmodifieddate"),
        associations="companies",
    ),
    "tickets": Endpoint(
        "/crm/v3/objects/tickets",
        (
            "subject",
            "content",
            "hs_pipeline",
            "hs_pipeline_stage",
            "hs_ticket_priority",
            "hs_lastmodifieddate",
        ),
    ),
    "line_items": Endpoint(
        "/crm/v3/objects/line_items",
        ("name", "quantity", "price", "amount", "hs_product_id", "hs_lastmodifieddate"),
    ),
    "engagements": Endpoint(
        "/engagements/v1/engagements/paged", cursor_parameter="offset"
    ),
    "pipelines": Endpoint("/crm/v3/pipelines/deals", takes_page_size=False),
    "owners": Endpoint("/crm/v3/owners/"),
    DEAL_PROPERTIES: Endpoint("/crm/v3/properties/deals", takes_page_size=False),
}
DEAL_COMPANIES = Endpoint("/crm/v3/objects/deals/{deal_id}/associations/companies")

# Default properties for a deal export.
DEAL_EXPORT_PROPERTIES = (
    "dealname",
    "amount",
    "dealstage",
    "pipeline",
    "closedate",
    "createdate",
    "hs_lastmodifieddate",
    "dealtype",
    "description",
)


def clamp_page_size(page_size: int) -> int:
    """Clamp the page size to the range that the provider accepts."""
    return max(1, min(page_size, MAX_PAGE_SIZE))
