select utm_key, count(*) as total_lead,
    count(*) filter (status = 'open') as open_lead,
    count(*) filter (status = 'qualified') as qualified_lead,
    count(*) filter (status = 'unqualified') as unqualified_lead,
    total_lead - open_lead - qualified_lead - unqualified_lead as other_lead
from (select *, $normalize(lead_status) as status from $newest_changes where change_type <> 'delete')
group by utm_key
