with dated as (
    select a.*, master_campaign_name as master
    from $activity a
    left join $campaign_dimension using (utm_key)
    where day is not null
),
points as (
    select asked.master, greatest(bought.day - asked.day, 1)::int as gap, count(distinct bought.sale_key) as sales
    from (from dated where is_lead) asked
    join (from dated where not is_lead) bought using (utm_key)
    group by all
)
select master as master_campaign_name, gap as conversion_days, sales as conversions,
    so_far as cumulative_conversions,
    so_far / nullif((select count(distinct lead_id) from dated where dated.master = p.master), 0)
        as cumulative_conversion_pct
from (select *, sum(sales) over (partition by master order by gap)::bigint as so_far from points) p
