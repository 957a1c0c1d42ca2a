select utm_key, count(distinct sale_key) as sale, count(distinct joined) as anchor_sale,
    count(invoice_number) filter (invoice_model_number is null) as lines_without_model,
    count(distinct joined) filter (numbers > 1) as collisions
from (
    select *, count(distinct invoice_number) over (partition by utm_key, joined) as numbers
    from (select *, invoice_number || invoice_model_number as joined from $typed_invoices)
)
group by utm_key
having sale <> anchor_sale or collisions > 0
