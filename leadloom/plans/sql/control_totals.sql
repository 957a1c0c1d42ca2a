select sum(lead)::bigint as total_lead, sum(sale)::bigint as total_sale, sum(revenue) as total_revenue
from $campaign_aging
