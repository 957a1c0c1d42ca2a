with sheet as (from $clean_leads where lead_id is not null),
records as (
    select lead_id, $utc(lead_updated_at) as at_time, 1 as precedence, 0 as change_id, false as deletes,
        max(lead_status) as lead_status
    from sheet where lead_updated_at is not null group by all
    union
    select lead_id, $utc(changed_at), 2, change_id, change_type = 'delete', lead_status from lead_changes
),
openings as (
    select lead_id,
        least(min(lead_date)::timestamp, (select min(at_time) from records where lead_id = sheet.lead_id)), 0, 0, false,
        if(count(*) > count(lead_updated_at), max(lead_status) filter (lead_updated_at is null), 'open')
    from sheet group by lead_id
),
turns as (
    select *, $normalize(lead_status) as status from (from records union all from openings)
    window w as (partition by lead_id order by at_time, precedence, change_id)
    qualify deletes or lag(deletes, 1, true) over w or status is distinct from lag(status) over w
),
periods as (
    select status, coalesce(at_time, min(at_time) over ())::date as since,
        (lead(at_time) over (partition by lead_id order by at_time, precedence, change_id))::date as until
    from turns
    qualify not deletes
),
days as (
    select unnest(generate_series(min(since), (select max(at_time) from turns), interval 1 day))::date as day, status
    from periods group by status
)
select day, days.status, count(*) filter (since = day) as entered, count(*) filter (until = day) as exited,
    count(*) filter (since <= day and coalesce(until > day, true)) as leads
from days
join periods on periods.status is not distinct from days.status
group by all
