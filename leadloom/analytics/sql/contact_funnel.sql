with messaged as (
    select utm_key, phone, min(read_at)::date as read_on
    from $distinct_messages
    where utm_key is not null and phone is not null
    group by all
),
asked as (
    select m.*, min(lead_date) as asked_on
    from messaged m
    left join (select *, $phone_digits(lead_phone) as phone from $clean_leads) l
        on l.utm_key = m.utm_key and l.phone = m.phone and lead_date >= read_on
    group by all
),
bought as (
    select a.*, min(invoice_date) as bought_on
    from asked a
    left join (select *, $phone_digits(lead_phone) as phone from $typed_invoices where amount > 0) i
        on i.utm_key = a.utm_key and i.phone = a.phone and invoice_date >= asked_on
    group by all
)
select utm_key, count(*) as recipients, count(read_on) as readers, count(asked_on) as enquirers,
    count(bought_on) as buyers
from bought
group by utm_key
