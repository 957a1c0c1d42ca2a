select * exclude (good, bad), total_lead - good - bad as open_lead, good as qualified_lead, bad as unqualified_lead,
    open_lead / nullif(total_lead, 0) as open_percentage,
    good / nullif(total_lead, 0) as qualified_percentage,
    bad / nullif(total_lead, 0) as unqualified_percentage
from (
    select month, $month_label(month) as month_label, channel, coalesce(master, utm_key) as master_campaign_name,
        if(first_send is null, 'Old Campaign', 'Current Campaign') as campaign_type,
        count(distinct lead_id) as total_lead, count(distinct sale_key) as total_sale, $monthly_revenue as revenue,
        count(distinct lead_id) filter (lead_status = 'Qualified') as good,
        count(distinct lead_id) filter (lead_status = 'Unqualified') as bad
    from $activity_in_send_month
    where day >= date '2025-03-01'
    group by all
)
