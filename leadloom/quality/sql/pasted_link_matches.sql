select utm_key, $normalize(named) as suggested_key, lead, revenue
from (
    select *, try(url_decode(replace(regexp_extract(utm_key, '[?&]utm_campaign=([^&#]*)', 1), '+', ' '))) as named
    from $unattributed_keys
)
where $normalize(named) in (select utm_key from $clean_campaigns where utm_key <> '')
