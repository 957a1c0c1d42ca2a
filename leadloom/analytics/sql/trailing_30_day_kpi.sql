select window_end, channel, count(distinct lead_id) as lead, count(distinct sale_key) as sale,
    coalesce(sum(amount), 0) as revenue, sale / nullif(lead, 0) as lead_to_sale
from (select *, day + unnest(range(30))::int as window_end from $activity where channel is not null)
where window_end <= date '2025-06-30'
group by window_end, channel
