select distinct message_id, channel, error_code,
    $normalize(utm_campaign_name) as utm_key,
    $phone_digits(recipient_phone) as phone,
    $utc(sent_at) as sent_at,
    $utc(delivered_at) as delivered_at,
    $utc(read_at) as read_at
from message_log
