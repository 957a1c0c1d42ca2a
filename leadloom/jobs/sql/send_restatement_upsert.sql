with updates as (
    select s.* exclude (export_id, line_no)
    from $ingest_send_sheet s
    join sheet_lines l on l.export_id = s.export_id and l.line_no = s.line_no
    where send_code is not null
    qualify row_number() over (partition by send_code order by exported_at desc, l.export_id desc, l.line_no desc) = 1
)
select *, 'kept' as origin from campaign_raw anti join updates using (send_code)
union all select *, 'replaced' from updates semi join campaign_raw using (send_code)
union all select *, 'inserted' from updates anti join campaign_raw using (send_code)
