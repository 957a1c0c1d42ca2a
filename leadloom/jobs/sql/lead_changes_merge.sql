with sheet as (from $lead_latest_state),
deciding as (
    select c.* from $newest_changes c
    anti join sheet on sheet.lead_id = c.lead_id and sheet.lead_updated_at > c.changed_at
)
select lead_id, lead_status, lead_sub_status, lead_brand, utm_key, lead_updated_at, 'sheet' as origin
from sheet anti join deciding using (lead_id)
union all
select lead_id, lead_status, lead_sub_status, lead_brand, utm_key, changed_at, 'feed'
from deciding where change_type <> 'delete'
