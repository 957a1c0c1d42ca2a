-- Dated activity with a channel, and what its key sent in the same month.
select *, len([edge for edge in [-1, 1, 7, 15, 30] if day - first_send > edge])::int as aging_order,
    ['Old Campaign', 'D0-D1', 'D2-D7', 'D8-D15', 'D16-D30', 'D30+'][aging_order + 1] as aging_bucket
from $activity a,
lateral (
    select min(sent_date) as first_send, min(master_campaign_name) as master
    from $clean_campaigns s
    where s.utm_key = a.utm_key and $month_of(s.sent_date) = a.month
)
where day is not null and channel is not null
