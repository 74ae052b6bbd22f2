-- The ten documents with the highest scores for each item of benchmark.
with words as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
),
wanted as (
    select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
),
lengths as (select doc_id, count(*) as n from words group by doc_id),
whole as (select count(*) as docs, sum(n)::bigint as terms from lengths),
counts as (select doc_id, term, count(*) as tf from words where term in (select term from wanted) group by doc_id, term),
weights as (
    select term, floor(1000 * ln((2 * docs + 2)::double / (2 * df + 1)))::bigint as w
    from (select term, count(*) as df from counts group by term), whole
),
scores as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::bigint as score
    from wanted join counts using (term) join weights using (term) join lengths using (doc_id), whole
    group by item_id, doc_id
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scores
where score > 0
qualify rank <= 10
