select 'campaign_anchor' as table_name, count(*) as row_count, sum(revenue) as control_sum from $campaign_anchor
union all select 'campaign_aging', count(*), sum(revenue) from $campaign_aging
union all select 'campaign_brand', count(*), sum(revenue) from $campaign_brand
union all select 'conversion_curve', count(*), sum(conversions) from $conversion_curve
union all select 'current_vs_rolling_metrics', count(*), sum(total_value) filter (metric = 'Revenue')
from $current_vs_rolling_metrics
union all select 'campaign_funnel_long', count(*), sum(value) from $campaign_funnel_long
