-- uses: document_words
with placed as (
    select doc_id, generate_subscripts(words, 1) as place, unnest(words) as word
    from document_words
),
windows as (
    select doc_id, place, string_agg(word, ' ') over thirteen as phrase
    from placed
    window thirteen as (
        partition by doc_id order by place rows between current row and 12 following
    )
    qualify count(*) over thirteen = 13
),
repeats as (
    select doc_id, place from windows qualify doc_id > min(doc_id) over (partition by phrase)
),
removed as (
    select distinct doc_id, unnest(range(place, place + 13)) as place from repeats
),
kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as kept_text
    from placed anti join removed using (doc_id, place)
    group by doc_id
)
select
    doc_id,
    len(words) as n_words,
    len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(kept_text, '')) as kept_sha256
from document_words left join kept using (doc_id)
