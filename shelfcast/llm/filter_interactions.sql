-- Every order of the five filters, applied to each part's documents one step after the other.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS fails
    FROM texts
), cells AS (
    SELECT part, fails, count(*) AS n,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(min(step) FILTER (contains(fails, filter_order[step]))
                    OVER (PARTITION BY part, fails, filter_order), 6) AS goes_at
    FROM cells, orders, range(1, 6) steps(step)
), counted AS (
    SELECT part, filter_order, step::INT AS step,
           sum(if(goes_at > step, n, 0))::BIGINT AS kept,
           sum(if(goes_at = step, n, 0))::BIGINT AS removed,
           sum(if(goes_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
           sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(goes_at = step, good, 0))::BIGINT AS good_lost,
           sum(if(goes_at = step, toxic, 0))::BIGINT AS toxic_lost,
           letter AS "filter"
    FROM fates GROUP BY part, filter_order, step, letter
)
SELECT *, (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley FROM counted
