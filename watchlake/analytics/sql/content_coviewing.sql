WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS viewers FROM ({{analytics/viewings}})
), pairs AS (
    SELECT a.content_id, b.content_id AS related_id, count(*) AS shared_viewers,
           count(*) / (a.viewers + b.viewers - count(*)) AS jaccard
    FROM seen AS a JOIN seen AS b ON a.user_id = b.user_id AND a.content_id != b.content_id
    GROUP BY a.content_id, b.content_id, a.viewers, b.viewers
    HAVING count(*) >= 3
)
SELECT content_id,
       row_number() OVER (PARTITION BY content_id ORDER BY jaccard DESC, related_id)::INTEGER
           AS place,
       related_id, shared_viewers, jaccard
FROM pairs
QUALIFY place <= 10
