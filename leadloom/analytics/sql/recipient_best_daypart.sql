with addressed as (select *, $daypart_order(read_at) as time_order from $distinct_messages where phone is not null),
favourites as (
    select phone, $daypart_label(time_order) as time_bucket, time_order, count(*) as bucket_reads
    from addressed
    where read_at is not null
    group by phone, time_order
    qualify row_number() over (partition by phone order by count(*) desc, time_order) = 1
)
select favourites.*, count(read_at) as read_count, count(*) as sent_count, max(read_at) as last_read_at
from favourites
join addressed using (phone)
group by all
