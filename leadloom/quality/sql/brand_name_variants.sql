select *, count(*) over (partition by brand) as variants
from (
    select spelling, $display_name(spelling) as brand, count(*) as row_count
    from (
        select lead_brand as spelling from leads_raw
        union all select invoice_brand_name from invoice_raw
        union all select brand_name from campaign_raw
    )
    where spelling is not null
    group by spelling
)
