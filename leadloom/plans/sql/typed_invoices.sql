select *, if($month_of(created_date) = $month_of(invoice_date), 'Current', 'Rolling') as conversion_type_new
from (
    select *,
        $parse_number(invoice_billing_amount) as amount,
        $parse_date(date_of_invoice) as invoice_date,
        $parse_date(created) as created_date,
        $normalize(final_utm_campaign) as utm_key,
        $sale_key as sale_key
    from invoice_raw
)
