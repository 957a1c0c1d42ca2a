with repairs as (
    select utm_key, suggested_key from $pasted_link_matches
    union all
    select utm_key, suggested_key from $utm_typo_matches
    where candidates = 1 and not regexp_matches(utm_key, '[?&]utm_campaign=') and distance * 6 <= length(suggested_key)
        and regexp_extract_all(utm_key, '[0-9]+') = regexp_extract_all(suggested_key, '[0-9]+')
),
repaired as (
    select coalesce(suggested_key, utm_key) as utm_key, count(distinct lead_id) as lead,
        coalesce(sum(amount), 0) as revenue
    from $activity
    left join repairs using (utm_key)
    group by 1
    having count(suggested_key) > 0
)
select utm_key, cost, repaired.lead, repaired.lead - reported.lead as recovered_leads, repaired.revenue,
    repaired.revenue - reported.revenue as recovered_revenue, roas as reported_roas,
    repaired.revenue / nullif(cost, 0) as repaired_roas
from repaired
join $campaign_anchor reported using (utm_key)
