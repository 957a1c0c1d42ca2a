select *,
    $normalize(final_utm_campaign) as utm_key,
    $parse_date(lead_created_at) as lead_date,
    $parse_date(close_date) as invoice_date_clean
from leads_raw
