with messages as (from $distinct_messages)
select utm_key, channel, count(*) as sent_count, count(delivered_at) as delivered_count,
    count(distinct phone) as recipients, max(sent_at) as last_sent_at
from messages m
where exists (
    from messages refusal
    where refusal.error_code = 'opted_out' and refusal.phone = m.phone and refusal.channel = m.channel
        and refusal.sent_at < m.sent_at
)
group by all
