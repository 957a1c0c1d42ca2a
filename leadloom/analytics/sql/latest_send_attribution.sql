with send_days as (
    select utm_key, sent_date, lead(sent_date) over (partition by utm_key order by sent_date) as next_sent_date,
        sum(sent)::bigint as sent, sum(cost) as cost
    from $clean_campaigns
    where utm_key is not null and sent_date is not null and sent > 0
    group by utm_key, sent_date
)
select s.*, count(distinct lead_id) as lead, count(distinct sale_key) as sale, coalesce(sum(amount), 0) as revenue
from send_days s
left join $activity a on a.utm_key = s.utm_key and day >= sent_date and day < coalesce(next_sent_date, 'infinity')
group by all
