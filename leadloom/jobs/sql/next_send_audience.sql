with addressed as (from $distinct_messages where phone is not null),
best_channels as (
    select phone, channel from addressed
    where channel is not null
    group by phone, channel
    having count(coalesce(delivered_at, read_at)) > 0 and count(*) filter (error_code = 'opted_out') = 0
    qualify row_number() over (partition by phone order by count(read_at) / count(*) desc, count(*) desc, channel) = 1
),
people as (
    select phone, count(*) filter (sent_at::date between '2025-06-24' and '2025-06-30') as recent_messages
    from addressed group by phone
),
recent_buyers as (
    select $phone_digits(lead_phone) as phone from $typed_invoices
    where amount > 0 and invoice_date between '2025-06-01' and '2025-06-30'
)
select phone, channel, time_bucket,
    case
        when channel is null then 'no_channel'
        when phone in (select phone from recent_buyers) then 'recent_buyer'
        when recent_messages >= 3 then 'message_limit'
        when phone in (select phone from $stream_unread_streaks) then 'not_reading'
        else 'send'
    end as decision
from people
left join best_channels using (phone)
left join $recipient_best_daypart using (phone)
