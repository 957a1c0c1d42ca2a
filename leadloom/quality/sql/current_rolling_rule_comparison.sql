select $month_of(invoice_date) as month, conversion_type_new as by_lead_month,
    case invoice_date > last_day(list_min(send_days)) when true then 'Rolling' when false then 'Current' end
        as by_first_send,
    if(list_contains(send_months, $month_of(invoice_date)), 'Current Campaign', 'Old Campaign') as by_same_month,
    count(*) as line_count, count(distinct sale_key) as sale, coalesce(sum(amount), 0) as revenue
from $typed_invoices
left join (
    select utm_key, list(sent_date) as send_days, list($month_of(sent_date)) as send_months
    from $clean_campaigns
    group by utm_key
) using (utm_key)
where invoice_date is not null
group by all
