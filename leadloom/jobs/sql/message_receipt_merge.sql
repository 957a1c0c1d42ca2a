select m.message_id, channel, sent_at,
    least(m.delivered_at, delivered) as delivered_at, least(m.read_at, seen) as read_at, clicked_at, failed_at,
    least(m.delivered_at, delivered) is distinct from m.delivered_at
        or least(m.read_at, seen) is distinct from m.read_at as changed
from $distinct_messages m,
lateral (
    select min(at_time) filter (receipt_type = 'delivered') as delivered,
        min(at_time) filter (receipt_type = 'read') as seen,
        min(at_time) filter (receipt_type = 'clicked') as clicked_at,
        min(at_time) filter (receipt_type = 'failed') as failed_at
    from (select *, $utc(event_at) as at_time from message_receipts) r
    where r.message_id = m.message_id and (m.sent_at is null or at_time >= m.sent_at)
)
