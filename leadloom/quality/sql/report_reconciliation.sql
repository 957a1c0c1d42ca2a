with totals as (
    select report, coalesce(l, 0)::bigint as lead, coalesce(s, 0)::bigint as sale, coalesce(r, 0) as revenue
    from (
        select 'source', count(distinct lead_id), count(distinct sale_key), sum(amount) from $activity
        union all select 'campaign_anchor', sum(lead), sum(sale), sum(revenue) from $campaign_anchor
        union all select 'campaign_aging', sum(lead), sum(sale), sum(revenue) from $campaign_aging
        union all select 'campaign_brand', sum(total_lead), sum(total_sale), sum(revenue) from $campaign_brand
        union all select 'monthly_channel_kpi', sum(lead), sum(sale), sum(revenue) from $monthly_channel_kpi
        union all select 'monthly_aging', sum(lead), sum(sale), sum(revenue) from $monthly_aging
    ) sums(report, l, s, r)
)
select t.*, t.lead / nullif(sheets.lead, 0) as lead_ratio, t.sale / nullif(sheets.sale, 0) as sale_ratio,
    t.revenue / nullif(sheets.revenue, 0) as revenue_ratio
from totals t
join totals sheets on sheets.report = 'source'
