nullif(regexp_extract(regexp_replace($0, '[^0-9]', '', 'g'), '.{10}$'), '')
