select channel, campaigns,
    case when not fittable then null when flat then 0 else slope end as elasticity,
    case when not fittable then null when flat then level else at_zero end as intercept,
    case when fittable and not flat then correlation ^ 2 end as r_squared
from (
    select channel, count(*) as campaigns, count(*) >= 3 and count(distinct cost) > 1 as fittable,
        count(distinct lead) = 1 as flat, min(y) as level,
        regr_slope(y, x) as slope, regr_intercept(y, x) as at_zero, corr(y, x) as correlation
    from (select *, ln(cost) as x, ln(1 + lead) as y from $paid_campaigns)
    group by channel
)
