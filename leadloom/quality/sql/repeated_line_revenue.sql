with each_once as (select distinct * from invoice_raw),
signed as (
    select *, 1 as weight from $typed_invoices
    union all select *, -1 from (with invoice_raw as (from each_once) from $typed_invoices)
)
select $month_of(invoice_date) as month, $crm_channel as channel, count(*) filter (weight = 1) as line_count,
    sum(weight)::bigint as repeated_lines, coalesce(sum(amount) filter (weight = 1), 0) as revenue,
    coalesce(sum(weight * amount), 0) as repeated_revenue, repeated_revenue / nullif(revenue, 0) as repeated_share
from signed
group by 1, 2
