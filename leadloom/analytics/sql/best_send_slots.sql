with slots as (
    select channel, (dayofweek(sent_at) + 1)::int as day_number, hour(sent_at)::int as hour, count(*) as n,
        count(read_at) as read_count, count(read_at) / count(*) as p, 1.96::double as z
    from $distinct_messages
    where sent_at is not null
    group by 1, 2, 3
    having read_count > 0
),
scored as (
    select *, (p + z ^ 2 / (2 * n) - z * sqrt(p * (1 - p) / n + z ^ 2 / (4 * n ^ 2))) / (1 + z ^ 2 / n) as score
    from slots
)
select channel, row_number() over (partition by channel order by score desc, day_number, hour)::int as slot_rank,
    day_number, hour, n as sent_count, read_count, p as read_rate, score
from scored
qualify slot_rank <= 3
