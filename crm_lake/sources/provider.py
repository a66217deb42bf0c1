"""HTTP client for the live provider API, with retries. Runs on executors inside the fetch tasks."""

import hashlib
import http.client
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from email.utils import mktime_tz, parsedate_tz
from pathlib import Path
from typing import Any, NamedTuple
from urllib.parse import quote, urlencode

from crm_lake.schemas import MAX_PAGE_SIZE
from crm_lake.sources.endpoints import (
    DEAL_COMPANIES,
    ENDPOINTS,
    Endpoint,
    clamp_page_size,
)

CONNECTION_ERROR_STATUS = 0


class FetchError(ConnectionError):
    """A page could not be fetched. The message is persisted, so it must not include the token or response body."""


class HttpResponse(NamedTuple):
    """An HTTP response. Header names are lowercase."""

    status: int
    headers: Mapping[str, str]
    body: str

    @property
    def is_transient(self) -> bool:
        return (
            self.status in (CONNECTION_ERROR_STATUS, http.client.TOO_MANY_REQUESTS)
            or self.status >= 500
        )


def http_get(url: str, token: str, timeout: float) -> HttpResponse:
    """Send a single GET request. The bearer token is not forwarded on redirects."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    request.add_unredirected_header("Authorization", f"Bearer {token}")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return HttpResponse(
                response.status, {}, response.read().decode(errors="replace")
            )
    except urllib.error.HTTPError as error:
        return HttpResponse(
            error.code,
            {name.lower(): value for name, value in error.headers.items()},
            "",
        )
    except (OSError, http.client.HTTPException):
        return HttpResponse(CONNECTION_ERROR_STATUS, {}, "")


def create_token_reader(token_dir: str) -> Callable[[Mapping[str, Any]], str | None]:
    """Return a function that reads a tenant's access token from `token_dir`.

    The directory must be accessible to executors, for example as a mounted secret. Each token file
    is named after the SHA-256 hex digest of the tenant ID.
    """

    def read_token(request: Mapping[str, Any]) -> str | None:
        token_file = Path(
            token_dir, hashlib.sha256(request["tenant_id"].encode()).hexdigest()
        )
        return token_file.read_text().strip() if token_file.is_file() else None

    return read_token


@dataclass(frozen=True)
class Provider:
    """API client that fetches one page per request, identified by its chain columns and `request_cursor`.

    `token_for` is called with the request on executors, which keeps credentials out of tables and
    query plans. `interval_header` optionally names the response header that gives the provider's
    rate-limit window in milliseconds.
    """

    base_url: str
    token_for: Callable[[Mapping[str, Any]], str | None]
    retries: int = 4
    first_delay: float = 1.0
    timeout: float = 30.0
    interval_header: str = ""
    endpoints: Mapping[str, Endpoint] = field(default_factory=ENDPOINTS.copy)
    get: Callable[[str, str, float], HttpResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, request: Mapping[str, Any]) -> str:
        url = self.url(request)
        token = self.token_for(request)
        if not token:
            raise FetchError("no access token")
        response = self.get(url, token, self.timeout)
        backoffs = (self.first_delay * 2**retry for retry in range(self.retries))
        while response.is_transient and (backoff := next(backoffs, None)) is not None:
            self.sleep(max(0.0, self._wait(response.headers, backoff)))
            response = self.get(url, token, self.timeout)
        if response.status // 100 != 2:
            raise FetchError(
                f"HTTP {response.status}" if response.status else "no connection"
            )
        return response.body

    def url(self, request: Mapping[str, Any]) -> str:
        """Build the URL of a list page, or of a deal's company associations if the request has a `deal_id`."""
        deal_id = request.get("deal_id")
        endpoint = (
            self.endpoints[request["resource"]] if deal_id is None else DEAL_COMPANIES
        )
        page_size = clamp_page_size(request.get("page_size", MAX_PAGE_SIZE))
        parameters = {
            "limit": page_size if endpoint.takes_page_size else None,
            "properties": ",".join(endpoint.properties) or None,
            "associations": endpoint.associations,
            "archived": "true" if endpoint.archived else None,
            endpoint.cursor_parameter: request["request_cursor"],
        }
        query = urlencode(
            {name: value for name, value in parameters.items() if value is not None}
        )
        path = endpoint.path.format(deal_id=quote(deal_id or "", safe=""))
        return f"{self.base_url.rstrip('/')}{path}?{query}".rstrip("?")

    def _wait(self, headers: Mapping[str, str], backoff: float) -> float:
        """Return the retry delay in seconds from the first valid rate-limit header, falling back to `backoff`."""
        delay_parsers = (
            lambda: float(headers["retry-after"]),
            lambda: mktime_tz(parsedate_tz(headers["retry-after"])) - time.time(),
            lambda: float(headers[self.interval_header.lower()]) / 1000,
        )
        for parse_delay in delay_parsers:
            with suppress(KeyError, TypeError, ValueError):
                if math.isfinite(seconds := parse_delay()):
                    return seconds
        return backoff
