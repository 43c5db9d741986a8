WITH RECURSIVE seen AS ({{analytics/viewings}}),
audience AS (SELECT count(DISTINCT user_id) AS size FROM seen),
needed AS (SELECT greatest(5, ceil(0.02 * size)) FROM audience),
frequent AS (
    SELECT content_id, list(user_id) AS users FROM seen
    GROUP BY content_id HAVING count(*) >= (FROM needed)
), bundles AS (
    SELECT [content_id] AS titles, users FROM frequent
    UNION ALL
    SELECT list_append(titles, content_id), list_intersect(bundles.users, frequent.users)
    FROM bundles JOIN frequent ON content_id > titles[-1]
    WHERE len(list_intersect(bundles.users, frequent.users)) >= (FROM needed)
)
SELECT titles, len(titles)::INTEGER AS set_size, len(users) AS viewers,
       len(users) / (FROM audience) AS support
FROM bundles
