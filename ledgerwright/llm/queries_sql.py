"""DuckDB reference queries for the expected corpus query results, where these can be expressed in SQL."""

WARC_PAGE_INDEX = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT row_number() OVER () AS place, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.place <> other.place AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), reachable(vec_id, partner) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reachable.vec_id, links.partner FROM reachable JOIN links ON links.vec_id = reachable.partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = embeddings.vec_id) AS n_links, component_id,
    vec_id = component_id AS kept
FROM embeddings JOIN (SELECT vec_id, min(partner) AS component_id FROM reachable GROUP BY vec_id) USING (vec_id)
"""

UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), ' end')) AS token FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE doc_id IN (SELECT doc_id FROM training) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (SELECT sum(n) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""
