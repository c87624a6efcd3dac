"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAREST_VECTORS_SQL = """
    with vectors as (
        select vec_id, [floor(256 * x::double) for x in embedding] as vector from embeddings
        where len([x for x in embedding if isfinite(x)]) = len(embedding)
    )
    select q.vec_id as query_id,
        row_number() over (
            partition by q.vec_id order by list_inner_product(q.vector, c.vector) desc, c.vec_id
        )::int as rank,
        c.vec_id, list_inner_product(q.vector, c.vector)::bigint as score
    from vectors as q join vectors as c on q.vec_id <> c.vec_id
    where q.vec_id % 50 = 0 qualify rank <= 5
"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
    with recursive split as (
        select doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') as words
        from documents
    ),
    shingles as (
        select *, count(*) over (partition by doc_id) as size from (
            select distinct doc_id, hash(words[n : n + 4]) as shingle
            from (select *, unnest(generate_series(1, greatest(1, len(words) - 4))) as n from split)
        )
    ),
    links as (
        select a.doc_id as a, b.doc_id as b from shingles as a join shingles as b using (shingle)
        group by a.doc_id, b.doc_id, a.size, b.size
        having 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ),
    reached as (
        select a, b from links union select reached.a, links.b from reached join links
        on reached.b = links.a
    )
    select a as doc_id, min(b) as class_id, count(*) as class_size,
        (select count(*) - 1 from links where links.a = reached.a) as n_links
    from reached group by a
"""
