WITH searched AS (FROM activity_history WHERE event_type = 'search'),
     played AS (
         FROM activity_history AS step SEMI JOIN searched AS earlier
         ON step.event_type = 'play' AND earlier.event_ts < step.event_ts
         AND earlier.user_id = step.user_id AND earlier.activity_date = step.activity_date
     ),
     liked AS (
         FROM activity_history AS step SEMI JOIN played AS earlier
         ON step.event_type = 'like' AND earlier.event_ts < step.event_ts
         AND earlier.user_id = step.user_id AND earlier.activity_date = step.activity_date
     ),
     shared AS (
         FROM activity_history AS step SEMI JOIN liked AS earlier
         ON step.event_type = 'share' AND earlier.event_ts < step.event_ts
         AND earlier.user_id = step.user_id AND earlier.activity_date = step.activity_date
     ),
     steps AS (FROM searched UNION ALL FROM played UNION ALL FROM liked UNION ALL FROM shared)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (event_type = 'search') AS searched,
       count(DISTINCT user_id) FILTER (event_type = 'play') AS played,
       count(DISTINCT user_id) FILTER (event_type = 'like') AS liked,
       count(DISTINCT user_id) FILTER (event_type = 'share') AS shared
FROM (SELECT DISTINCT activity_date FROM activity_history) LEFT JOIN steps USING (activity_date)
GROUP BY activity_date
