with logged as (from $distinct_messages where sent_at is not null),
both_sides as (
    select utm_key, message_id, read_at from logged
    union all by name
    select utm_key, sent_date, sent, open_count
    from $clean_campaigns
    where sent_date between (select min(sent_at)::date from logged) and (select max(sent_at)::date from logged)
)
select utm_key, coalesce(sum(sent), 0)::bigint as sheet_sent, count(message_id) as log_sent,
    coalesce(sum(open_count), 0)::bigint as sheet_opened, count(read_at) as log_read,
    sheet_sent - log_sent as difference,
    case
        when log_sent = 0 then 'sheet_only'
        when count(sent_date) = 0 then 'log_only'
        when difference = 0 then 'match'
        else 'mismatch'
    end as status
from both_sides
where utm_key is not null
group by utm_key
