select lead_id, lead_status, lead_sub_status, lead_brand, utm_key, $utc(lead_updated_at) as lead_updated_at,
    min(lead_date) over (partition by lead_id) as first_lead_date, count(*) over (partition by lead_id) as row_count
from $clean_leads l
where lead_id is not null
qualify row_number() over (
    partition by lead_id
    order by l.lead_updated_at desc, lead_status desc, lead_sub_status desc, lead_brand desc, utm_key desc
) = 1
