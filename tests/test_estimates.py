"""Tests that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from crm_lake.plans.deals.quantiles import QUANTILES, approx_amount_quantiles
from crm_lake.plans.history.counts import approx_record_counts
from tests.support import run_query, rows, make_history_row, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Create data for one tenant with too many deals for a sketch to represent exactly."""
    deals = [
        make_history_row("deals", str(i), {"amount": str(i**2 % 10_007 - 50)}, day=day)
        for i in range(30_000)
        for day in (0, 40)[: 1 + i % 2]
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), record_history=deals)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    sql = """SELECT tenant_id, list(amount ORDER BY amount) AS amounts
             FROM (SELECT tenant_id, as_number(properties ->> 'amount') AS amount FROM live_deals)
             WHERE amount IS NOT NULL GROUP BY ALL"""
    exact = {
        row["tenant_id"]: row["amounts"] for row in run_query(data_dir, sql).to_pylist()
    }
    estimated = rows(approx_amount_quantiles(spark, data_dir))
    assert [tenant for tenant, *_ in estimated] == sorted(exact)
    for tenant, n, min_amount, max_amount, *estimates in estimated:
        amounts = exact[tenant]
        assert (n, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_approx_record_counts_roll_up_across_months_and_resources(spark, data_dir):
    sql = """SELECT coalesce(resource, 'all') AS resource_or_all, coalesce(month, 'all') AS month_or_all,
                    count(*) AS n_rows, count(DISTINCT (tenant_id, kind, id)) AS n_records
             FROM (SELECT *, resource AS kind, strftime(utc(extracted_at), '%Y-%m') AS month FROM record_history)
             GROUP BY CUBE (resource, month)"""
    exact = sorted(tuple(row.values()) for row in run_query(data_dir, sql).to_pylist())
    estimated = rows(approx_record_counts(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, n_records) in zip(estimated, exact):
        assert abs(estimate - n_records) <= max(2, 0.05 * n_records)
