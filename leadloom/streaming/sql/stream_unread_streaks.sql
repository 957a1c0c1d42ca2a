select phone, count(*) as streak_length, min(sent_at) as streak_start, max(sent_at) as last_sent_at, ever_read
from (
    select *, count(read_at) over (partition by phone) > 0 as ever_read,
        count(read_at) over (partition by phone order by sent_at desc, message_id desc) as reads_since
    from $distinct_messages
    where sent_at is not null and phone is not null
)
where reads_since = 0
group by all
having count(*) >= 5
