if(bool_or(is_lead), coalesce(sum(amount), 0), sum(amount))
