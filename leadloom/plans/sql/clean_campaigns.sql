select *, $normalize(utm_campaign_name) as utm_key, sent_date as sent_date_clean, $parse_number(spend) as cost
from campaign_raw
