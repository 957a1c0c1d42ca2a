with accepted as (
    select export_id, line_no from $ingest_lead_sheet
    union all select export_id, line_no from $ingest_send_sheet
    union all select export_id, line_no from $ingest_invoice_sheet
),
tabs(tab_name, titles) as (
    select 'leads', list(replace(column_name, '_', '')) from (describe leads_raw)
    union all select 'sends', list(replace(column_name, '_', '')) from (describe campaign_raw)
    union all select 'invoices', list(replace(column_name, '_', '')) from (describe invoice_raw)
),
checked as (
    select l.export_id, l.line_no, tab_name, titles, a.line_no is not null as is_accepted,
        cells[:len(titles)] as in_range, cells[len(titles) + 1:] as beyond
    from $sheet_cells l
    join tabs using (tab_name)
    left join accepted a on a.export_id = l.export_id and a.line_no = l.line_no
)
select export_id, tab_name,
    count(*) filter (line_no = 1 and [regexp_replace(lower(cell), '[^a-z]', '', 'g') for cell in in_range] = titles) > 0
        as header_ok,
    count(*) filter (line_no > 1) as data_lines,
    count(*) filter (line_no > 1 and not is_accepted) as rejected_lines,
    count(*) filter (is_accepted and list_count(in_range) = 0) as blank_lines,
    count(*) filter (is_accepted and list_count(beyond) > 0) as wide_lines
from checked
group by all
