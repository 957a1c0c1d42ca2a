with brands as (
    select utm_key, brand as brand_name,
        count(distinct lead_id) as total_lead,
        count(distinct sale_key) as total_sale,
        coalesce(sum(amount), 0) as revenue,
        count(distinct lead_id) filter (lead_status ilike 'open') as open_lead,
        count(distinct lead_id) filter (lead_status ilike 'qualified') as qualified_lead,
        count(distinct lead_id) filter (lead_status ilike 'unqualified') as unqualified_lead
    from $activity
    group by utm_key, brand, brand is null and is_lead
)
select utm_key, send_month, business, channel, master_campaign_name, sent_date, anchor.brand_name as primary_brand,
    brands.* exclude (utm_key),
    qualified_lead / nullif(total_lead, 0) as qualified_pct,
    open_lead / nullif(total_lead, 0) as open_pct,
    unqualified_lead / nullif(total_lead, 0) as unqualified_pct
from $campaign_anchor anchor
left join brands using (utm_key)
