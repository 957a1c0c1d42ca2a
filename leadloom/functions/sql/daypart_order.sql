coalesce(nullif(hour($utc($0)) // 4, 0), 6)::int
