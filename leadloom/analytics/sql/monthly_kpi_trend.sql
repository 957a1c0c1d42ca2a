with cells as (select crm_month, crm_channel, lead, coalesce(revenue, 0) as revenue from $monthly_channel_kpi)
select c.*, c.lead / nullif(m.lead, 0) as lead_vs_last_month, c.revenue / nullif(m.revenue, 0) as revenue_vs_last_month,
    c.revenue / nullif(y.revenue, 0) as revenue_vs_last_year,
    sum(c.revenue) over (partition by c.crm_channel, year(c.crm_month) order by c.crm_month) as ytd_revenue,
    c.revenue / nullif(sum(c.revenue) over (partition by c.crm_month), 0) as revenue_share
from cells c
left join cells m on m.crm_channel = c.crm_channel and m.crm_month + interval 1 month = c.crm_month
left join cells y on y.crm_channel = c.crm_channel and y.crm_month + interval 1 year = c.crm_month
