with all_sends as (from $send_restatement_upsert),
all_leads as (from leads_raw union all by name select * exclude (lead_updated_at) from $ingest_lead_sheet),
all_invoices as (from invoice_raw union all by name from $ingest_invoice_sheet),
was as (select struct_pack(table_name, utm_key, crm_month, crm_channel, metric) as figure, value from $watched_figures),
now as (
    with campaign_raw as (from all_sends), leads_raw as (from all_leads), invoice_raw as (from all_invoices)
    select struct_pack(table_name, utm_key, crm_month, crm_channel, metric) as figure, value from $watched_figures
)
select unnest(coalesce(was.figure, now.figure)),
    case when was.figure is null then 'added' when now.figure is null then 'removed' else 'changed' end as change_type,
    was.value as old_value, now.value as new_value
from was
full join now on was.figure is not distinct from now.figure
where change_type <> 'changed' or (old_value is null) <> (new_value is null)
    or abs(new_value - old_value) > greatest(0.005, 1e-9 * greatest(abs(old_value), abs(new_value)))
