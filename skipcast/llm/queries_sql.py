"""DuckDB statements of the corpus results that SQL can state, for checking the queries."""

# Compares all pairs within a label, which the hashing avoids.
COSINE_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_count(embedding) = len(embedding)
      AND list_bool_and([isfinite(x) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON reachable.other = links.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reachable
GROUP BY vec_id
"""

# What must come back from the archives, worked out from the pages without writing any.
ARCHIVE_INVENTORY_SQL = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS hexadecimal,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(hexadecimal, 1 + 5 * (i // 4), 5))::BIGINT
                     >> (15 - 5 * (i % 4))) & 31)]
           FOR i IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to,
       replace(replace(replace(replace(coalesce(nullif(url, ''), 'about:blank'),
           chr(13), '%0D'), chr(10), '%0A'), chr(9), '%09'), ' ', '%20') AS url,
       true AS is_intact
FROM payloads
"""
