select status as from_status, next_status as to_status, count(*) as moves,
    avg((epoch_us(next_time) - epoch_us(at_time)) / 3600e6) as mean_hours,
    count(*) / sum(count(*)) over (partition by status) as share
from $status_turns
where not deletes and next_time is not null
group by status, next_status
