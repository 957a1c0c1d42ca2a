select month, channel, aging_bucket, aging_order, count(distinct lead_id) as lead
from $activity_in_send_month
where is_lead
group by all
