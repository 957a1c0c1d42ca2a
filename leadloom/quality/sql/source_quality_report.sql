with tables as (
    select 'leads_raw' as table_name, count(*) as total_rows, map {
        'missing_key': count(*) - count(nullif(utm_key, '')),
        'no_date': count(*) - count(lead_date),
        'repeated_row': count(*) - (select count(*) from (select distinct * from leads_raw)),
        'missing_id': count(*) - count(lead_id),
        'no_channel': count(*) - count($crm_channel)
    } as failures
    from $clean_leads
    union all
    select 'campaign_raw', count(*), map {
        'missing_key': count(*) - count(nullif(utm_key, '')),
        'no_date': count(*) - count(sent_date),
        'repeated_row': count(*) - (select count(*) from (select distinct * from campaign_raw)),
        'no_amount': count(*) - count(cost),
        'funnel_order': count(*) filter (delivered > sent or open_count > delivered or click_count > open_count)
    }
    from $clean_campaigns
    union all
    select 'invoice_raw', count(*), map {
        'missing_key': count(*) - count(nullif(utm_key, '')),
        'no_date': count(*) - count(invoice_date),
        'repeated_row': count(*) - (select count(*) from (select distinct * from invoice_raw)),
        'missing_id': count(*) - count(invoice_number),
        'no_amount': count(*) - count(amount)
    }
    from $typed_invoices
)
select *, failed_rows / nullif(total_rows, 0) as failed_share
from (
    select table_name, unnest(map_keys(failures)) as check_name, unnest(map_values(failures)) as failed_rows, total_rows
    from tables
)
