select * replace ($send_channel(channel) as channel) from $campaign_anchor where utm_key is not null and cost > 0
