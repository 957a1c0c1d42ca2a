with purchases as (
    select row_number() over () as purchase, $phone_digits(lead_phone) as phone, invoice_date, amount
    from $typed_invoices
    where amount > 0
),
credits as (
    select utm_key,
        if(row_number() over (p order by sent_at, message_id) = 1, amount, 0) as to_first,
        if(row_number() over (p order by sent_at desc, message_id desc) = 1, amount, 0) as to_last,
        amount / count(*) over p as equally,
        amount * weight / sum(weight) over p as decayed
    from (
        select *, pow(0.5, (invoice_date - sent_at::date) / 7) as weight
        from purchases
        join $distinct_messages using (phone)
        where read_at is not null and invoice_date - sent_at::date between 0 and 30
    )
    window p as (partition by purchase)
)
select utm_key, count(*) as touches, sum(to_first) as first_touch_revenue, sum(to_last) as last_touch_revenue,
    sum(equally) as linear_revenue, sum(decayed) as time_decay_revenue
from credits
group by utm_key
