select utm_key, send_month, business, channel, master_campaign_name, sent_date,
    unnest(['Sent', 'Delivered', 'Opened', 'Clicked', 'Lead', 'Sale']) as stage,
    unnest([sent, delivered, opened, clicked, lead, sale]) as value,
    unnest([1, 2, 3, 4, 5, 6]) as stage_order
from $campaign_anchor
