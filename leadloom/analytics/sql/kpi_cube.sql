with keys as (
    select utm_key, $month_of(sent_date) as month, business, $send_channel(channel) as channel
    from $campaign_dimension
),
facts as (
    select utm_key, cost from $clean_campaigns
    union all by name select utm_key, lead_id, sale_key, amount from $activity
)
select month, business, channel, grouping(month) = 1 as all_months, grouping(business) = 1 as all_businesses,
    grouping(channel) = 1 as all_channels, count(distinct utm_key) as campaigns, sum(cost) as cost,
    count(distinct lead_id) as lead, count(distinct sale_key) as sale, coalesce(sum(amount), 0) as revenue,
    coalesce(sum(amount), 0) / nullif(sum(cost), 0) as roas
from keys
join facts using (utm_key)
group by cube (month, business, channel)
having count(*) > 0
