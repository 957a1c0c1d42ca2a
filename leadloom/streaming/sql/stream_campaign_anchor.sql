select utm_key, master_campaign_name, cost, lead, sale, revenue, roas from $campaign_anchor
