with recursive holders as (
    from (
        select lead_id, $phone_digits(lead_phone) as contact from leads_raw
        union select lead_id, $normalize(lead_email) from leads_raw where contains(lead_email, '@')
    )
    where lead_id is not null and contact is not null
    qualify count(*) over (partition by contact) <= 100
),
reachable as (
    select lead_id, lead_id as other from leads_raw where lead_id is not null
    union
    select reachable.lead_id, theirs.lead_id
    from reachable
    join holders mine on mine.lead_id = reachable.other
    join holders theirs using (contact)
)
select lead_id, min(other) as person_id, count(distinct other) as person_leads
from reachable
group by lead_id
