select utm_key,
    min(columns('^(send_month|business|channel|master_campaign_name|sent_date)$')) as "\0",
    count(*) as send_count,
    greatest(
        count(distinct send_month), count(distinct business), count(distinct channel),
        count(distinct master_campaign_name)
    ) > 1 as conflicting
from $clean_campaigns
group by utm_key
