select lead_id, row_number() over (partition by lead_id order by at_time, change_id)::int as version, status,
    at_time as valid_from, next_time as valid_to, next_time is null as is_current
from $status_turns
where not deletes
