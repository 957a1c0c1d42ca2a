-- The figures that the change log watches, one per row.
select table_name, utm_key, crm_month, crm_channel, unnest(['cost', 'lead', 'sale', 'revenue']) as metric,
    unnest([cost, lead, sale, revenue]::double[]) as value
from (
    select 'campaign_anchor' as table_name, utm_key, cost, lead, sale, revenue from $campaign_anchor
    union all by name
    select 'monthly_channel_kpi' as table_name, crm_month, crm_channel, cost, lead, sale, revenue
    from $monthly_channel_kpi
)
