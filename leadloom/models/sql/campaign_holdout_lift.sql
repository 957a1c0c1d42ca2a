with held_back as (
    select $normalize(utm_campaign_name) as utm_key, $phone_digits(h.phone) as phone,
        min($utc(withheld_at))::date as day
    from campaign_holdouts h where withheld_at is not null group by 1, 2
),
sent_to as (
    select utm_key, phone, min(sent_at)::date as day
    from $distinct_messages anti join held_back using (utm_key, phone)
    where sent_at is not null group by all
),
bought as (select $phone_digits(lead_phone) as phone, invoice_date from $typed_invoices where amount > 0),
people as (
    select *, exists (from bought where bought.phone = person.phone and invoice_date - day between 0 and 27) as buys
    from (select *, true as is_withheld from held_back union all select *, false from sent_to) person
    where utm_key is not null and phone is not null
),
counts as (
    select utm_key,
        count(*) filter (not is_withheld) as messaged, count(*) filter (not is_withheld and buys) as messaged_buyers,
        count(*) filter (is_withheld) as withheld, count(*) filter (is_withheld and buys) as withheld_buyers,
        messaged * (withheld_buyers / withheld) as expected,
        1.96 * messaged * sqrt(
            (messaged_buyers + 1) * (messaged - messaged_buyers + 1) / (messaged + 2) ^ 3
            + (withheld_buyers + 1) * (withheld - withheld_buyers + 1) / (withheld + 2) ^ 3
        ) as margin
    from people
    group by utm_key
    having messaged > 0 and withheld > 0
)
select * exclude (expected, margin), messaged_buyers - expected as incremental_buyers,
    incremental_buyers - margin as incremental_low, incremental_buyers + margin as incremental_high,
    incremental_buyers / nullif(expected, 0) as lift
from counts
