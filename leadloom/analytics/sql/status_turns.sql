-- The edits that delete a lead or give it another status, with the time and outcome of the next such edit.
with edits as (
    select distinct lead_id, change_id, $utc(changed_at) as at_time, change_type = 'delete' as deletes,
        $normalize(lead_status) as status
    from lead_changes
),
turns as (
    from edits
    window w as (partition by lead_id order by at_time, change_id)
    qualify deletes or lag(deletes, 1, true) over w or status is distinct from lag(status) over w
)
select *, lead(at_time) over w as next_time, lead(if(deletes, '(deleted)', status)) over w as next_status
from turns
window w as (partition by lead_id order by at_time, change_id)
