select month, $month_label(month) as month_label, channel, aging_bucket, aging_order,
    count(distinct lead_id) as lead, count(distinct sale_key) as sale, $monthly_revenue as revenue,
    sale / nullif(lead, 0) as conversion_rate, revenue / nullif(sale, 0) as aov
from $activity_in_send_month
group by month, channel, aging_bucket, aging_order
