select * replace (try_cast(lead_id as bigint) as lead_id, try_cast(lead_updated_at as timestamp) as lead_updated_at)
from (
    select export_id, line_no,
        cells[1] as lead_id, cells[2] as lead_number, cells[3] as lead_first_name, cells[4] as lead_email,
        cells[5] as lead_phone, cells[6] as city_name, cells[7] as lead_created_at, cells[8] as close_date,
        cells[9] as lead_source, cells[10] as marketing_source, cells[11] as marketing_medium,
        cells[12] as marketing_campaign, cells[13] as marketing_content, cells[14] as lead_os_name,
        cells[15] as lead_brand, cells[16] as model_number, cells[17] as lead_status, cells[18] as lead_sub_status,
        cells[19] as lead_updated_at, cells[20] as remarks, cells[21] as final_utm_campaign
    from $sheet_cells
    where tab_name = 'leads' and line_no > 1 and cells is not null
)
where $is_integer(lead_id)
    and lead_updated_at is not distinct from strftime(try_cast(lead_updated_at as timestamp), '%Y-%m-%d %H:%M:%S')
