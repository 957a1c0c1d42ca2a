with items as (
    select distinct invoice_number, brand
    from (select *, $display_name(invoice_brand_name) as brand from $typed_invoices)
    where amount > 0 and invoice_number is not null and brand <> ''
),
givens as (
    select invoice_number, brand as given_a, null as given_b from items
    union all
    select invoice_number, a.brand, b.brand from items a join items b using (invoice_number) where a.brand < b.brand
),
rules as (
    select given_a, given_b, brand as then_brand, count(*) as baskets, with_given, with_then
    from (select *, count(*) over (partition by given_a, given_b) as with_given from givens)
    join (select *, count(*) over (partition by brand) as with_then from items) using (invoice_number)
    where brand <> given_a and brand is distinct from given_b
    group by all
)
select given_a, given_b, then_brand, baskets, baskets / n as support, baskets / with_given as confidence,
    confidence / (with_then / n) as lift
from rules, (select count(distinct invoice_number) as n from items)
where baskets >= 2 and baskets * 2000 >= n
