with keys as (from $campaign_anchor where utm_key is not null and master_campaign_name is not null),
masters as (select master_campaign_name, min(sent_date) as sent_date, sum(cost) as cost from keys group by all),
sold as (
    select master_campaign_name, invoice_date, amount,
        sum(amount) over (partition by master_campaign_name order by invoice_date) as earned
    from $typed_invoices
    join keys using (utm_key)
    where invoice_date is not null
)
select masters.*, coalesce(sum(amount), 0) as revenue,
    min(invoice_date) filter (cost > 0 and earned >= cost) as payback_date,
    (payback_date - sent_date)::int as days_to_payback
from masters
left join sold using (master_campaign_name)
group by masters.master_campaign_name, sent_date, cost
