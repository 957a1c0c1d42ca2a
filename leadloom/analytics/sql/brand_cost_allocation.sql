select business, brand, amount is not null as allocated, sum(carried) as cost, coalesce(sum(amount), 0) as revenue,
    coalesce(sum(amount), 0) / nullif(sum(carried), 0) as roas
from (
    select business, $display_name(invoice_brand_name) as brand, amount,
        coalesce(cost, 0) * coalesce(amount / sum(amount) over (partition by utm_key), 1) as carried
    from $campaign_anchor
    left join (from $typed_invoices where amount > 0) using (utm_key)
)
group by all
