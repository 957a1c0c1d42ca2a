date_trunc('month', $0)::date
