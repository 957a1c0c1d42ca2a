select $month_of(lead_date) as cohort_month, channel, months_since, count(*) as cohort_leads,
    count(*) filter (bought_in = months_since) as converted,
    count(*) filter (bought_in <= months_since) as cumulative_converted,
    cumulative_converted / cohort_leads as conversion_rate
from (
    select *, date_diff('month', lead_date, first_sale_date) as bought_in,
        unnest(generate_series(0, date_diff('month', lead_date, date '2025-06-30')))::int as months_since
    from $lead_outcomes
)
group by cohort_month, channel, months_since
