select $normalize(marketing_source) as source, $normalize(marketing_medium) as medium, $crm_channel as channel,
    count(*) filter (is_lead) as lead_rows, count(*) filter (not is_lead) as invoice_rows
from (
    select marketing_source, marketing_medium, true as is_lead from leads_raw
    union all select marketing_source, marketing_medium, false from invoice_raw
)
group by all
