select *, sale / nullif(sum(sale) over (partition by asked_brand), 0) as sale_share
from (
    select asked_brand, bought_brand, count(distinct sale_key) as sale, coalesce(sum(amount), 0) as revenue
    from (
        select *, $display_name(lead_brand__brand_name) as asked_brand,
            $display_name(invoice_brand_name) as bought_brand
        from $typed_invoices
    )
    where asked_brand <> '' and bought_brand <> ''
    group by all
)
