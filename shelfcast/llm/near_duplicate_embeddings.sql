WITH RECURSIVE usable AS (
    SELECT vec_id, [coalesce(part, 0)::DOUBLE FOR part IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
      AND list_bool_or([part <> 0 FOR part IN embedding])
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id,
    min(reached) = vec_id AS kept
FROM reachable
GROUP BY vec_id
