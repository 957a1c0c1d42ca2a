-- DuckDB measures bytes, so the non-ASCII characters of a pair are first swapped for control characters.
with pairs as (
    select stray.*, known.utm_key as suggestion,
        coalesce(array_to_string(list_distinct(stray.wide || known.wide), ''), '') as both_wide
    from (select *, regexp_extract_all(utm_key, '[^[:ascii:]]') as wide from $unattributed_keys) stray
    join (select *, regexp_extract_all(utm_key, '[^[:ascii:]]') as wide from $campaign_dimension) known
        on length(known.utm_key) between length(stray.utm_key) - 2 and length(stray.utm_key) + 2
    where stray.utm_key <> '' and known.utm_key <> ''
),
measured as (
    select *,
        levenshtein(translate(utm_key, both_wide, spare), translate(suggestion, both_wide, spare))::int as distance
    from pairs, (select array_to_string([chr(code::int) for code in range(14, 32)], '') as spare)
)
select utm_key, min(suggestion) as suggested_key, distance, count(*) as candidates, lead, revenue
from measured
where distance <= 2
group by utm_key, distance, lead, revenue
qualify distance = min(distance) over (partition by utm_key)
