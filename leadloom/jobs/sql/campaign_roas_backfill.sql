with snapshots as (
    select utm_key, last_day(sent_date + to_months(months_live)) as snapshot_date, months_live
    from (
        select utm_key, sent_date,
            unnest(generate_series(0, date_diff('month', sent_date, date '2025-06-30')))::int as months_live
        from $campaign_dimension
        where utm_key is not null
    )
)
select *, revenue / nullif(cost, 0) as roas
from snapshots s,
lateral (select sum(cost) as cost from $clean_campaigns c where c.utm_key = s.utm_key and sent_date <= snapshot_date),
lateral (
    select count(distinct lead_id) as lead, count(distinct sale_key) as sale, coalesce(sum(amount), 0) as revenue
    from $activity a
    where a.utm_key = s.utm_key and day <= snapshot_date
)
