with words as (
    select doc_id, source, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) as word from documents
),
lengths as (
    select doc_id, count(*) as size, count(*) over () as texts, avg(size) over () as mean_size
    from words
    group by doc_id
),
hits as (
    select doc_id, source, lower(word) as term, count(*) as times,
        count(*) over (partition by lower(word)) as holders
    from words
    where strlen(word) = length(word) and lower(word) in ('heat', 'rent', 'resting')
    group by 1, 2, 3
)
select
    doc_id, source, count(*)::int as terms_matched, sum(times)::int as hit_count,
    sum(
        ln(1 + (texts - holders + 0.5) / (holders + 0.5))
        * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * size / mean_size))
    ) as score
from hits join lengths using (doc_id)
group by all
