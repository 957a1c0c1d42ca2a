select *, revenue / nullif(cost, 0) as roas
from (
    select utm_key, min(send_month) as send_month, min(business) as business, min(channel) as channel,
        min(master_campaign_name) as master_campaign_name, min(sent_date) as sent_date,
        min(brand_name) as brand_name, min(utm_campaign_name) as utm_campaign_name,
        sum(sent)::bigint as sent, sum(delivered)::bigint as delivered, sum(open_count)::bigint as opened,
        sum(click_count)::bigint as clicked, sum(cost) as cost
    from $clean_campaigns
    group by utm_key
) campaign,
lateral (
    select count(distinct lead_id) as lead, count(distinct bare_sale_key) as sale, coalesce(sum(amount), 0) as revenue
    from $activity a
    where a.utm_key = campaign.utm_key
)
