with payloads as (
    select page_id, coalesce(html, '') as payload from pages
), compared as (
    select *, max(page_id) over (partition by payload) as largest_id from payloads
), decided as (
    select *, strlen(payload) >= 1000 and page_id is distinct from largest_id as is_revisit from compared
)
select
    page_id,
    strlen(payload) as payload_bytes,
    sha1(payload) as payload_digest,
    case when is_revisit then 'revisit' else 'response' end as record_type,
    case when is_revisit then largest_id end as refers_to
from decided
