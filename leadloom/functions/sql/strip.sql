regexp_replace($0, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
