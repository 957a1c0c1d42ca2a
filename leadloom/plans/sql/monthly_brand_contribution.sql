select * exclude (good, bad), total_lead - good - bad as open_lead, good as qualified_lead, bad as unqualified_lead
from (
    select month, $month_label(month) as month_label, channel, brand,
        if(count(distinct is_lead) = 2, 'Current', if(bool_or(is_lead), 'Lead Only', 'Sale Only')) as brand_type,
        count(distinct lead_id) as total_lead, count(distinct sale_key) as total_sale, $monthly_revenue as revenue,
        count(distinct lead_id) filter (lead_status = 'Qualified') as good,
        count(distinct lead_id) filter (lead_status = 'Unqualified') as bad
    from $activity
    where day >= date '2025-03-01' and channel is not null
    group by all
)
