with followed as (
    select channel, coalesce(first_sale_date <= date '2025-06-30', false) as bought,
        if(bought, days_to_sale, date '2025-06-30' - lead_date)::int as days
    from $lead_outcomes
    where lead_date <= date '2025-06-30'
),
steps as (
    select channel, days,
        (select count(*) from followed later where later.channel = f.channel and later.days >= f.days) as at_risk,
        count(*) filter (bought) as converted, count(*) filter (not bought) as censored
    from followed f
    group by channel, days
)
select *, 1 - product(1 - converted / at_risk) over (partition by channel order by days) as conversion_probability
from steps
