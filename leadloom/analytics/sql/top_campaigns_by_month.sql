select $month_of(sent_date) as month, channel,
    row_number() over (launch order by roas desc, utm_key)::int as roas_rank,
    utm_key, master_campaign_name, cost, lead, revenue, roas, cost / sum(cost) over launch as cost_share
from $paid_campaigns
where sent_date is not null
window launch as (partition by $month_of(sent_date), channel)
qualify roas_rank <= 5
