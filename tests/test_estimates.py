"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import math

import pytest

from leadloom.analytics.estimates import reach_rollup, run_approx_reach_rollup
from tests.support import (
    query_duckdb,
    assert_same_rows,
    rows_by_key,
    results_in_advance,
)

ANY_DATA = pytest.mark.parametrize("data", ["ample_dir", "awkward_dir", "empty_dir"])


@pytest.fixture(scope="module")
def result_of(request):
    with results_in_advance(request) as results:
        yield results


@pytest.fixture
def paired(request, result_of, query, data):
    """Return a function that pairs the query's rows with a reference SQL query's rows by key."""

    def pair_rows(sql: str, *key_columns: str) -> list[tuple[dict, dict]]:
        estimates = rows_by_key(result_of(query, data), *key_columns)
        exact = rows_by_key(
            query_duckdb(request.getfixturevalue(data), sql), *key_columns
        )
        assert estimates.keys() == exact.keys()
        return [(estimates[key], exact[key]) for key in exact]

    return pair_rows


def assert_count_near(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_quantiles_near(
    estimates: dict[float, float], sorted_values: list, rank_error: float
) -> None:
    n = len(sorted_values)
    for quantile, estimate in estimates.items():
        min_rank = math.floor((quantile - rank_error) * n)
        max_rank = math.ceil((quantile + rank_error) * n) + 1
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[min(max_rank, n) - 1]
        )
    assert list(estimates.values()) == sorted(estimates.values())


@ANY_DATA
@pytest.mark.parametrize("query", ["approx_monthly_leads_and_sales"])
def test_monthly_counts_are_within_tolerance(paired):
    sql = """
        select month, channel, count(distinct lead_id) as leads, count(distinct sale_key) as sales,
            coalesce(sum(amount), 0) as revenue
        from $activity where day is not null and channel is not null
        group by cube (month, channel) having count(*) > 0
    """
    for estimate, exact in paired(sql, "month", "channel"):
        assert_count_near(estimate["lead_estimate"], exact["leads"])
        assert_count_near(estimate["sale_estimate"], exact["sales"])
        assert estimate["revenue"] == pytest.approx(exact["revenue"])


@ANY_DATA
@pytest.mark.parametrize("query", ["approx_reach_rollup"])
def test_reach_is_within_tolerance(paired):
    sql = """
        select grain, date_trunc(grain, sent_at)::date as period_start, channel, count(*) as sent,
            count(distinct phone) as reach, count(distinct phone) filter (read_at is not null) as readers
        from (select *, unnest(['day', 'week', 'month']) as grain from $distinct_messages)
        where sent_at is not null and phone is not null group by all
    """
    for estimate, exact in paired(sql, "grain", "period_start", "channel"):
        assert estimate["sent_count"] == exact["sent"]
        assert_count_near(estimate["reach_estimate"], exact["reach"])
        assert_count_near(estimate["reader_estimate"], exact["readers"])


@ANY_DATA
@pytest.mark.parametrize("query", ["approx_channel_overlap"])
def test_channel_overlap_is_within_tolerance(paired):
    sql = """
        with audiences as (
            select $month_of(sent_at) as month, channel, list(distinct phone) as people from $distinct_messages
            where sent_at is not null and phone is not null and channel is not null group by all
        )
        select month, a.channel as channel_a, b.channel as channel_b,
            list_unique(a.people || b.people) as in_either, len(list_intersect(a.people, b.people)) as in_both
        from audiences a join audiences b using (month) where a.channel < b.channel
    """
    for estimate, exact in paired(sql, "month", "channel_a", "channel_b"):
        assert_count_near(estimate["either_estimate"], exact["in_either"])
        assert abs(estimate["both_estimate"] - exact["in_both"]) <= max(
            0.05 * exact["in_either"], 2
        )
        assert 0 <= estimate["both_estimate"] <= estimate["either_estimate"]


@ANY_DATA
@pytest.mark.parametrize("query", ["approx_read_delay_quantiles"])
def test_read_delay_quantiles_are_within_tolerance(paired):
    sql = """
        select channel, $daypart_label(part) as time_bucket, list(delay order by delay) as delays
        from (
            select channel, $daypart_order(sent_at) as part, (epoch_us(read_at) - epoch_us(sent_at)) / 1e6 as delay
            from $distinct_messages
        ) where delay >= 0 group by all
    """
    for estimate, exact in paired(sql, "channel", "time_bucket"):
        assert estimate["read_count"] == len(exact["delays"])
        assert_quantiles_near(
            {p / 100: estimate[f"p{p}_seconds"] for p in (50, 90, 99)},
            exact["delays"],
            0.005,
        )


@ANY_DATA
@pytest.mark.parametrize("query", ["approx_days_to_sale_quantiles"])
def test_days_to_sale_quantiles_are_within_tolerance(paired):
    sql = """
        select $display_name(invoice_brand_name) as brand, list_sort(list(invoice_date - created_date)) as lags
        from $typed_invoices where amount > 0 and invoice_date >= created_date group by all
    """
    for estimate, exact in paired(sql, "brand"):
        assert estimate["line_count"] == len(exact["lags"])
        assert_quantiles_near(
            {p / 100: estimate[f"p{p}_days"] for p in (25, 50, 75, 95)},
            exact["lags"],
            0.01,
        )


def test_reach_rollup_reads_stored_daily_summaries(spark, tiny_dir, warehouse):
    rollup_df = run_approx_reach_rollup(spark, tiny_dir, warehouse.root.path)
    summaries_df = warehouse.read("daily_reach")
    assert set(rollup_df.inputFiles()) == set(summaries_df.inputFiles())
    assert summaries_df.count() == rollup_df.filter("grain = 'day'").count()
    assert_same_rows(rollup_df, reach_rollup(summaries_df))
