select * replace (
    try_cast(sent_date as date) as sent_date,
    try_cast(sent as bigint) as sent,
    try_cast(delivered as bigint) as delivered,
    try_cast(open_count as bigint) as open_count,
    try_cast(click_count as bigint) as click_count
)
from (
    select export_id, line_no,
        cells[1] as send_code, cells[2] as send_month, cells[3] as business, cells[4] as channel,
        cells[5] as master_campaign_name, cells[6] as utm_campaign_name, cells[7] as brand_name,
        cells[8] as sent_date, cells[9] as sent, cells[10] as delivered, cells[11] as open_count,
        cells[12] as click_count, cells[13] as spend, cells[14] as audience_segment, cells[15] as template_name,
        cells[16] as remarks
    from $sheet_cells
    where tab_name = 'sends' and line_no > 1 and cells is not null
)
where $is_integer(sent) and $is_integer(delivered) and $is_integer(open_count) and $is_integer(click_count)
    and sent_date is not distinct from strftime(try_cast(sent_date as date), '%Y-%m-%d')
