with usable as (
    select vec_id, embedding
    from embeddings
    where vec_id is not null and len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), queries as (
    select vec_id, min(embedding) as embedding from usable where vec_id % 50 = 0 group by vec_id
), scored as (
    select
        q.vec_id as query_id,
        c.vec_id,
        coalesce(list_sum(list_transform(
            list_zip(q.embedding, c.embedding),
            lambda pair: floor(256 * pair[1]::double)::bigint * floor(256 * pair[2]::double)::bigint
        )), 0)::bigint as score
    from queries q join usable c on c.vec_id <> q.vec_id
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored
qualify rank <= 5
