select distinct message_id, clicked_at, utm_key, channel, sent_at,
    (epoch_us(clicked_at) - epoch_us(sent_at)) // 1000000 as seconds_to_click
from $distinct_messages
join (select message_id, $utc(event_at) as clicked_at from message_receipts where receipt_type = 'clicked')
    using (message_id)
where clicked_at between sent_at and sent_at + interval 24 hours
