"""Tests for provider requests and retries, using mocked HTTP responses and dummy tokens."""

import hashlib
import io
import time
import urllib.error
import urllib.request
import urllib.response
from dataclasses import replace
from email.utils import formatdate

import pytest

from crm_lake.sources.endpoints import ENDPOINTS
from crm_lake.sources.provider import (
    CONNECTION_ERROR_STATUS,
    FetchError,
    Provider,
    HttpResponse,
    http_get,
    create_token_reader,
)

BASE_URL = "https://provider.invalid"
REQUEST = {
    "tenant_id": "t",
    "resource": "owners",
    "request_cursor": None,
    "page_size": 100,
}
EMPTY_PAGE_RESPONSE = HttpResponse(200, {}, '{"results": []}')


def make_mock_provider(
    *responses: HttpResponse, token: str | None = "made-up"
) -> tuple[Provider, list[float]]:
    """Return a provider that serves the responses in order, and a list that records its retry delays."""
    delays, response_iter = [], iter(responses)
    provider = Provider(
        BASE_URL, lambda _: token, interval_header="X-Interval", sleep=delays.append
    )
    return replace(provider, get=lambda *_: next(response_iter)), delays


@pytest.mark.parametrize(
    ("request_", "address"),
    [
        ({"page_size": 500}, "/crm/v3/owners/?limit=100"),
        (
            {"request_cursor": "a&b", "page_size": 0},
            "/crm/v3/owners/?limit=1&after=a%26b",
        ),
        ({"resource": "pipelines"}, "/crm/v3/pipelines/deals"),
        (
            {"resource": "engagements", "request_cursor": "7"},
            "/engagements/v1/engagements/paged?limit=100&offset=7",
        ),
        (
            {"deal_id": "/", "request_cursor": ""},
            "/crm/v3/objects/deals/%2F/associations/companies?limit=100&after=",
        ),
    ],
)
def test_builds_request_url(request_, address):
    assert make_mock_provider()[0].url(REQUEST | request_) == BASE_URL + address


def test_deals_url_supports_custom_properties_and_archived_flag():
    endpoint = replace(
        ENDPOINTS["deals"], properties=("amount", "dealtype"), archived=True
    )
    url = replace(make_mock_provider()[0], endpoints={"deals": endpoint}).url(
        REQUEST | {"resource": "deals"}
    )
    assert url.endswith(
        "deals?limit=100&properties=amount%2Cdealtype&associations=companies&archived=true"
    )


def test_transient_failures_are_retried_four_times_with_exponential_backoff():
    failures = [
        HttpResponse(status, {}, "")
        for status in (429, 500, CONNECTION_ERROR_STATUS, 503)
    ]
    provider, delays = make_mock_provider(*failures, EMPTY_PAGE_RESPONSE)
    assert provider(REQUEST) == EMPTY_PAGE_RESPONSE.body and delays == [1, 2, 4, 8]
    with pytest.raises(FetchError, match="HTTP 429"):
        make_mock_provider(*failures, failures[0], EMPTY_PAGE_RESPONSE)[0](REQUEST)


@pytest.mark.parametrize(
    ("headers", "wait"),
    [
        ({"retry-after": "3", "x-interval": "9000"}, 3),
        ({"retry-after": "0.25"}, 0.25),
        ({"retry-after": formatdate(0, usegmt=True)}, 0),
        ({"x-interval": "9000"}, 9),
        ({"retry-after": "soon"}, 1),
        ({"retry-after": "inf"}, 1),
    ],
)
def test_valid_rate_limit_headers_override_backoff(headers, wait):
    provider, delays = make_mock_provider(
        HttpResponse(429, headers, ""), EMPTY_PAGE_RESPONSE
    )
    provider(REQUEST)
    assert delays == [wait]


def test_retry_after_accepts_http_date():
    provider, delays = make_mock_provider(
        HttpResponse(
            429, {"retry-after": formatdate(time.time() + 60, usegmt=True)}, ""
        ),
        EMPTY_PAGE_RESPONSE,
    )
    provider(REQUEST)
    assert delays == [pytest.approx(60, abs=5)]


@pytest.mark.parametrize("status", [400, 401, 403, 404])
def test_client_error_is_not_retried_and_does_not_leak_response_body(status):
    with pytest.raises(FetchError, match=f"^HTTP {status}$"):
        make_mock_provider(
            HttpResponse(status, {}, "private details"), EMPTY_PAGE_RESPONSE
        )[0](REQUEST)


def test_tokens_are_read_from_per_tenant_files(tmp_path):
    (tmp_path / hashlib.sha256(b"t").hexdigest()).write_text("made-up\n")
    read_token = create_token_reader(str(tmp_path))
    assert (read_token(REQUEST), read_token({"tenant_id": "../t"})) == ("made-up", None)
    with pytest.raises(FetchError, match="no access token"):
        make_mock_provider(token=None)[0](REQUEST)


def test_http_get_returns_response_on_success_error_and_timeout(monkeypatch):
    def mock_urlopen(request: urllib.request.Request, timeout: float):
        assert request.unredirected_hdrs == {"Authorization": "Bearer made-up"}
        if request.full_url.endswith("busy"):
            raise urllib.error.HTTPError(
                request.full_url, 429, "", {"Retry-After": "2"}, io.BytesIO()
            )
        if request.full_url.endswith("slow"):
            raise TimeoutError
        return urllib.response.addinfourl(
            io.BytesIO("é".encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    responses = [
        http_get(f"{BASE_URL}/{path}", "made-up", 1)
        for path in ("fine", "busy", "slow")
    ]
    assert responses == [
        (200, {}, "é"),
        (429, {"retry-after": "2"}, ""),
        (CONNECTION_ERROR_STATUS, {}, ""),
    ]
