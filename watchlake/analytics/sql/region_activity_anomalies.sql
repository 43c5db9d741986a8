WITH counts AS (
         SELECT region, activity_date, count(*) AS events FROM activity_history GROUP BY ALL
     ),
     days AS (
         SELECT region, unnest((SELECT list(DISTINCT activity_date) FROM counts)) AS activity_date
         FROM (SELECT DISTINCT region FROM counts)
     ),
     filled AS (
         SELECT region, activity_date, coalesce(events, 0) AS events
         FROM days LEFT JOIN counts USING (region, activity_date)
     ),
     compared AS (
         SELECT *,
                (SELECT if(count(*) = 4, median(earlier.events), NULL) FROM filled AS earlier
                 WHERE earlier.region = filled.region
                   AND filled.activity_date - earlier.activity_date IN (7, 14, 21, 28)) AS baseline
         FROM filled
     )
SELECT *,
       CASE WHEN baseline IS NULL OR baseline < 10 THEN 'unrated'
            WHEN events < baseline / 2 THEN 'drop'
            WHEN events > baseline * 2 THEN 'spike'
            ELSE 'normal' END AS verdict
FROM compared
