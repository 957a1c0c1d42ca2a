with counted as (
    select *, conversion_type_new = 'Current' as early from $activity where channel is not null
),
cells as (
    select month, channel, sum(amount) as revenue,
        count(distinct sale_key) filter (early) as s0, count(distinct sale_key) filter (not early) as s1,
        sum(if(early, amount, 0)) as r0, sum(if(early, 0, amount)) as r1
    from counted
    where not is_lead
    group by all
),
costed as (
    select *,
        (select count(distinct lead_id) from counted a where a.month = cells.month and a.channel = cells.channel) as l,
        revenue / nullif(sum(revenue) over (partition by month), 0)
            * (select sum(cost) from $clean_campaigns where $month_of(sent_date) = cells.month) as c
    from cells
)
select month, channel, unnest([1, 2, 3, 4]) as metric_order, unnest(['Lead', 'Cost', 'Sale', 'Revenue']) as metric,
    unnest([l, c, s0, r0]) as current_value, unnest([null, null, s1, r1]) as rolling_value,
    unnest([l, c, s0 + s1, r0 + r1]) as total_value
from costed
