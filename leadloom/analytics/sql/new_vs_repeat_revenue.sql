select $month_of(invoice_date) as month, channel, if(invoice_date = first_day, 'New', 'Repeat') as customer_type,
    count(distinct customer) as customers, count(distinct sale_key) as sale, sum(amount) as revenue,
    sum(amount) / nullif(count(distinct sale_key), 0) as aov
from (select *, min(invoice_date) over (partition by customer) as first_day from $customer_purchases)
group by all
