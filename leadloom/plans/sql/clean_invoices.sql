select lead_first_name, close_date, lead_phone, lead_email, city_name, marketing_source, marketing_campaign,
    marketing_medium, lead_os_name, created, lead_statuses, lead_sub_statuses, invoice_costomer_number,
    invoice_number, amount as invoice_billing_amount, invoice_type, invoice_brand_name, invoice_date,
    invoice_model_number, brands__brand_name, lead_brand__brand_name, utm_key, conversion_type_new
from $typed_invoices
