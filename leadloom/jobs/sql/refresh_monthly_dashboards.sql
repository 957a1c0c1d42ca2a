select 'monthly_channel_kpi' as table_name, count(*) as row_count, sum(revenue) as control_sum
from $monthly_channel_kpi
union all select 'daily_send_funnel', count(*), sum(total_leads) from $daily_send_funnel
union all select 'monthly_aging', count(*), sum(revenue) from $monthly_aging
union all select 'monthly_campaign_quality', count(*), sum(revenue) from $monthly_campaign_quality
union all select 'monthly_brand_contribution', count(*), sum(revenue) from $monthly_brand_contribution
union all select 'monthly_financial_summary', count(*), sum(total_value) filter (metric = 'Revenue')
from $monthly_financial_summary
union all select 'monthly_funnel_long', count(*), sum(value) from $monthly_funnel_long
