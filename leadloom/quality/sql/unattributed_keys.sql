select utm_key, count(distinct lead_id) as lead, count(distinct sale_key) as sale,
    coalesce(sum(amount), 0) as revenue, min(day) as first_seen, max(day) as last_seen
from $activity
anti join $clean_campaigns using (utm_key)
group by utm_key
