with sides as (
    select c.side, c.send_month, c.business, c.channel, c.master_campaign_name, c.sent_date,
        len([edge for edge in [-1, 1, 7, 15, 30, 45, 60, 75, 90] if coalesce(a.day - c.sent_date > edge, true)])::int
            as bucket_order,
        count(distinct lead_id) as leads, count(distinct sale_key) as sales, sum(amount) as amounts
    from (select *, unnest(['lead', 'invoice']) as side from $campaign_dimension) c
    left join $activity a on a.utm_key = c.utm_key and a.is_lead = (c.side = 'lead')
    group by 1, 2, 3, 4, 5, 6, 7
)
select coalesce(x.send_month, y.send_month) as send_month, coalesce(x.business, y.business) as business,
    coalesce(x.channel, y.channel) as channel, master_campaign_name, sent_date,
    ['Pre-Campaign', 'D0-D1', 'D2-D7', 'D8-D15', 'D16-D30', 'D31-D45', 'D46-D60', 'D61-D75', 'D76-D90', 'D90+']
        [bucket_order + 1] as aging_bucket,
    bucket_order, coalesce(x.leads, 0) as lead, coalesce(y.sales, 0) as sale, coalesce(y.amounts, 0) as revenue,
    sale / nullif(lead, 0) as conversion_rate, revenue / nullif(sale, 0) as aov
from (from sides where side = 'lead') x
full join (from sides where side = 'invoice') y using (master_campaign_name, sent_date, bucket_order)
