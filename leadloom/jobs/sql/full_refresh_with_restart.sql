select table_name, if(table_name like '%funnel_long', 'view', 'table') as kind,
    if(table_name similar to 'clean_.*|invoice_campaign_map|campaign_anchor', 1, 2) as built_in_run, row_count
from (
    select table_name, row_count from $refresh_campaign_dashboards
    union all select table_name, row_count from $refresh_monthly_dashboards
    union all select 'clean_leads', count(*) from leads_raw
    union all select 'clean_campaigns', count(*) from campaign_raw
    union all select 'clean_invoices', count(*) from invoice_raw
    union all select 'invoice_campaign_map', count(*) from $invoice_campaign_map
)
