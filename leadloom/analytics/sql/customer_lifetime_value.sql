with lines as (
    select *, $phone_digits(lead_phone) as phone, coalesce($crm_channel, 'Other') as channel from $typed_invoices
),
shared_phones as (
    select phone from lines where phone is not null group by phone having count(distinct lead_number) > 100
),
bought as (
    select amount, invoice_date, channel,
        case
            when invoice_costomer_number <> 'WALK-IN' then 'account ' || invoice_costomer_number
            when phone not in (from shared_phones) then 'phone ' || phone
        end as customer
    from lines
    where amount > 0 and invoice_date is not null
),
acquired as (
    select customer, amount, invoice_date, min($month_of(invoice_date)) over (partition by customer) as cohort_month,
        first(channel) over (partition by customer order by invoice_date, channel) as channel
    from bought
    where customer is not null
),
months as (
    select cohort_month, channel, true as identified,
        date_diff('month', cohort_month, invoice_date)::int as months_since, customers,
        count(distinct customer) as active_customers, sum(amount) as revenue
    from (select *, count(distinct customer) over (partition by cohort_month, channel) as customers from acquired)
    group by all
)
select *,
    sum(revenue) over (partition by cohort_month, channel order by months_since) / customers as value_per_customer,
    (
        select sum(cost) from $clean_campaigns s
        where $month_of(sent_date) = cohort_month and $send_channel(s.channel) = months.channel
    ) / customers as cost_per_customer
from months
union all by name
select $month_of(invoice_date) as cohort_month, channel, false as identified, sum(amount) as revenue
from bought
where customer is null
group by all
