with addressed as (from $distinct_messages where sent_at is not null and phone is not null)
select channel, prior_messages, count(*) as sent_count, count(read_at) as read_count,
    count(read_at) / count(*) as read_rate, count(distinct phone) as recipients
from addressed m,
lateral (
    select least(count(*), 10)::int as prior_messages
    from addressed p
    where p.phone = m.phone and p.sent_at < m.sent_at and p.sent_at >= m.sent_at - interval 168 hours
)
group by all
