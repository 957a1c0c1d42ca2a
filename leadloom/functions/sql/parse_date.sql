case
    when $strip($0) similar to '\d\d?-\d\d?-\d{4}' then try_strptime($strip($0), '%d-%m-%Y')
    when $strip($0) similar to '\d{4}-\d\d?-\d\d?' then try_strptime($strip($0), '%Y-%m-%d')
    when $strip($0) similar to '\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?(\.\d+)?(Z|[+-]\d\d?:\d\d?)?'
        then try_strptime(replace(regexp_extract($0, '[\d-]+[ T][\d:]+'), 'T', ' '), '%Y-%m-%d %H:%M:%S')
            - coalesce(try_cast(regexp_extract($0, ':[\d.]+\+?(-?\b\d+:\d+)', 1) || ':00' as interval), interval 0 day)
end::date
