select export_id, line_no,
    cells[1] as lead_number, cells[2] as lead_first_name, cells[3] as lead_email, cells[4] as lead_phone,
    cells[5] as city_name, cells[6] as created, cells[7] as close_date, cells[8] as lead_source,
    cells[9] as marketing_source, cells[10] as marketing_campaign, cells[11] as marketing_adgroup,
    cells[12] as marketing_medium, cells[13] as marketing_term, cells[14] as marketing_content,
    cells[15] as lead_os_name, cells[16] as lead_brand__brand_name, cells[17] as brands__brand_name,
    cells[18] as model_number, cells[19] as lead_statuses, cells[20] as lead_sub_statuses,
    cells[21] as invoice_number, cells[22] as invoice_costomer_number, cells[23] as invoice_brand_name,
    cells[24] as invoice_model_number, cells[25] as invoice_billing_amount, cells[26] as invoice_type,
    cells[27] as date_of_invoice, cells[28] as final_utm_campaign
from $sheet_cells
where tab_name = 'invoices' and line_no > 1 and cells is not null
