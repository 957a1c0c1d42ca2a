with results as (
    select month as crm_month, channel as crm_channel, count(distinct lead_id) as lead,
        count(distinct sale_key) as sale, $monthly_revenue as revenue
    from $activity
    where day is not null and channel is not null
    group by all
),
effort as (
    select $month_of(sent_date) as month, $month_label(sent_date) as month_label, $send_channel(channel) as channel,
        sum(sent)::bigint as sent, sum(delivered)::bigint as delivered, sum(open_count)::bigint as opened,
        sum(click_count)::bigint as clicked, sum(cost) as cost
    from $clean_campaigns
    group by 1, 2, 3
)
select crm_month, crm_channel, effort.*, lead, sale, revenue,
    lead / nullif(clicked, 0) as click_to_lead_pct, sale / nullif(lead, 0) as lead_to_sale_pct,
    sale / nullif(clicked, 0) as click_to_sale_pct, cost / nullif(lead, 0) as cpl, cost / nullif(sale, 0) as cps,
    revenue / nullif(sale, 0) as aov, revenue / nullif(cost, 0) as roas, 'Current' as stage
from results
left join effort on month = crm_month and channel = crm_channel
