with arrivals as (
    select lead_number, lead_date, min(utm_key) as utm_key, coalesce(min($crm_channel), 'Other') as channel
    from $clean_leads
    where lead_number is not null
    group by lead_number, lead_date
    qualify lead_date = min(lead_date) over (partition by lead_number)
)
select a.*, min(invoice_date) as first_sale_date, min(invoice_date - lead_date)::int as days_to_sale,
    count(distinct sale_key) as sale, coalesce(sum(amount), 0) as revenue
from arrivals a
left join (from $typed_invoices where amount > 0) i on i.lead_number = a.lead_number and invoice_date >= lead_date
group by all
