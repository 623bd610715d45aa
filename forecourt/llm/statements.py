"""DuckDB SQL equivalents of some of the report queries, run against views named after the tables."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

_SIMILAR_GROUPS_SQL_TEMPLATE = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct(list_transform(
               range(greatest(len(words) - 4, least(len(words), 1))),
               lambda skipped: array_to_string(words[skipped + 1 : skipped + 5], ' ')
           )) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= {percent} * (one.size + other.size - count(*))
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
), groups AS (
    SELECT doc_id, len(shingles) AS n_shingles, min(other_id) AS component_id
    FROM sets JOIN reached USING (doc_id)
    GROUP BY ALL
)
"""

NEAR_DUPLICATES_SQL = (
    _SIMILAR_GROUPS_SQL_TEMPLATE.format(percent=75) + "SELECT * FROM groups"
)

MINHASH_GROUPS_SQL = (
    _SIMILAR_GROUPS_SQL_TEMPLATE.format(percent=85)
    + "SELECT *, doc_id = component_id AS kept FROM groups"
)

CENTROID_CLUSTERS_SQL = """
WITH RECURSIVE entries AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda entry: isfinite(entry))) = 64
), starts AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INTEGER AS cluster
    FROM (SELECT DISTINCT vec_id FROM entries)
    QUALIFY cluster < 40
), centroids (iteration, cluster, dimension, central) AS (
    SELECT 0, cluster, dimension, x FROM starts JOIN entries USING (vec_id)
    UNION ALL
    SELECT iteration + 1, cluster, dimension, coalesce(mean, central)
    FROM centroids LEFT JOIN (
        SELECT cluster, dimension, floor(sum(x) / count(*))::BIGINT AS mean
        FROM entries JOIN (
            SELECT vec_id, cluster
            FROM entries JOIN centroids USING (dimension)
            GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - central) * (x - central)), cluster) = 1
        ) USING (vec_id)
        GROUP BY ALL
    ) USING (cluster, dimension)
    WHERE iteration < 5
), final AS (
    SELECT * FROM centroids WHERE iteration = 5
), assigned AS (
    SELECT vec_id, cluster, sum((x - central) * (x - central))::BIGINT AS distance
    FROM entries JOIN final USING (dimension)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       centroid_sha256
FROM assigned JOIN (
    SELECT cluster, sha256(string_agg(central, ',' ORDER BY dimension)) AS centroid_sha256 FROM final GROUP BY cluster
) USING (cluster)
"""
