with counts as (
    select channel, 'lead' as metric, day, count(distinct lead_id) as value from $activity group by all
    union all
    select channel, 'sale', day, count(distinct sale_key) from $activity group by channel, day
),
calendar as (
    select channel, metric, unnest(generate_series(min(day), date '2025-06-30', interval 1 day))::date as day
    from counts where value > 0 group by channel, metric
),
series as (
    select calendar.*, coalesce(value, 0) as value
    from calendar
    left join counts
        on counts.channel is not distinct from calendar.channel and counts.metric = calendar.metric
        and counts.day = calendar.day
),
judged as (
    select today.channel, today.metric, today.day as alert_date, today.value,
        median(earlier.value::double) as expected, greatest(mad(earlier.value::double), sqrt(expected), 1) as spread
    from series today
    join series earlier
        on earlier.channel is not distinct from today.channel and earlier.metric = today.metric
        and today.day - earlier.day in (7, 14, 21, 28, 35, 42, 49, 56)
    group by 1, 2, 3, 4
    having count(*) = 8
)
select *, (value - expected) / spread as score, if(value > expected, 'spike', 'drop') as direction
from judged
where abs(score) > 4
