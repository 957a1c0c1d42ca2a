select window_start, window_start + interval 1 hour as window_end, channel, count(*) as sent_count,
    count(delivered_at) as delivered_count, count(read_at) as read_count, count(error_code) as failed_count,
    count(delivered_at) / count(*) as delivery_rate, count(read_at) / count(*) as read_rate
from (
    select *, time_bucket(interval 15 minutes, sent_at) - to_minutes(unnest([0, 15, 30, 45])) as window_start
    from $distinct_messages
    where sent_at is not null
)
group by all
