select dayname(sent) as day, (dayofweek(sent) + 1)::int as day_number, hour(sent)::int as hour,
    strftime(sent, '%-I %p') as hour_label, $daypart_label(time_order) as time_bucket, time_order,
    count(*) as sent_count, count(read_at) as read_count,
    (20000 * count(read_at) + count(*)) // (2 * count(*)) / 100 as read_percent
from (select $utc(sent_at) as sent, $daypart_order(sent_at) as time_order, read_at from message_log)
group by all
order by day_number nulls first, time_order, hour
