WITH RECURSIVE habits AS (
    FROM ({{analytics/title_moves}})
    QUALIFY weight >= 2 AND 10 * weight >= sum(weight) OVER (PARTITION BY source)
), links AS (
    SELECT source, target FROM habits UNION SELECT target, source FROM habits
), reachable AS (
    SELECT DISTINCT content_id, content_id AS other FROM ({{analytics/viewings}})
    UNION
    SELECT content_id, target FROM reachable JOIN links ON source = other
)
SELECT content_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY content_id
