select * replace ($utc(changed_at) as changed_at), $normalize(final_utm_campaign) as utm_key
from lead_changes c
qualify row_number() over (partition by lead_id order by c.changed_at desc, change_id desc) = 1
