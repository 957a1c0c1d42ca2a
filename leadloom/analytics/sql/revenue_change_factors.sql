with cells as (
    select crm_month, crm_channel, coalesce(revenue, 0) as revenue, lead as n, lead_to_sale_pct as p,
        coalesce(revenue, 0) / nullif(sale, 0) as v
    from $monthly_channel_kpi
),
changes as (
    select now.crm_month, now.crm_channel, now.revenue, now.revenue - was.revenue as revenue_change,
        was.n, was.p, was.v, now.n - was.n as dn, now.p - was.p as dp, now.v - was.v as dv
    from cells now
    join cells was on was.crm_channel = now.crm_channel and was.crm_month + interval 1 month = now.crm_month
)
select crm_month, crm_channel, revenue, revenue_change,
    dn * (p * v + (dp * v + p * dv) / 2 + dp * dv / 3) as from_leads,
    dp * (n * v + (dn * v + n * dv) / 2 + dn * dv / 3) as from_conversion,
    dv * (n * p + (dn * p + n * dp) / 2 + dn * dp / 3) as from_order_value
from changes
