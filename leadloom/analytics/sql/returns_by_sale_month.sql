with lines as (
    select *, $display_name(invoice_brand_name) as brand, coalesce(invoice_model_number, 'NA') as model
    from $typed_invoices
    where amount <> 0
),
sold as (from lines where amount > 0),
placed as (
    select *,
        case
            when amount > 0 then invoice_date
            when sale_key in (select sale_key from sold)
                then (select min(sold.invoice_date) from sold where sold.sale_key = lines.sale_key)
            when invoice_costomer_number <> 'WALK-IN' then (
                select max(sold.invoice_date) from sold
                where sold.invoice_costomer_number = lines.invoice_costomer_number and sold.model = lines.model
                    and sold.invoice_date <= lines.invoice_date
            )
        end as sold_on
    from lines
)
select $month_of(sold_on) as sale_month, brand, coalesce(sum(amount) filter (amount > 0), 0) as gross_revenue,
    coalesce(sum(-amount) filter (amount < 0), 0) as refunded, sum(amount) as net_revenue,
    count(*) filter (amount < 0) as return_lines,
    avg(invoice_date - sold_on) filter (amount < 0) as mean_days_to_return,
    refunded / nullif(gross_revenue, 0) as refund_rate
from placed
group by 1, 2
