with slots as (
    select sent_date, $month_label(sent_date) as month_label, channel, sum(sent)::bigint as sent,
        sum(delivered)::bigint as delivered, sum(open_count)::bigint as opened, sum(click_count)::bigint as clicks,
        unnest(list(distinct utm_key)) as utm_key
    from $clean_campaigns
    where sent > 0 and sent_date is not null
    group by sent_date, channel
),
reached as (
    select slots.* exclude (utm_key), lead_id, sale_key, date_diff('month', $month_of(sent_date), a.month) as age
    from slots
    left join $activity a on a.utm_key = if(slots.channel is null, null, slots.utm_key)
)
select sent_date, month_label, channel, sent, delivered, opened, clicks,
    count(distinct lead_id) filter (age = 0) as current_leads,
    count(distinct lead_id) filter (age > 0) as rolling_leads,
    current_leads + rolling_leads as total_leads,
    count(distinct sale_key) filter (age = 0) as current_sales,
    count(distinct sale_key) filter (age > 0) as rolling_sales,
    current_sales + rolling_sales as total_sales
from reached
group by sent_date, month_label, channel, sent, delivered, opened, clicks
