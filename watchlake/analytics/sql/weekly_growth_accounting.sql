WITH weeks AS (
    SELECT *, lag(week_start) OVER own AS previous, lead(week_start) OVER own AS next
    FROM ({{analytics/active_weeks}})
    WINDOW own AS (PARTITION BY user_id ORDER BY week_start)
)
SELECT week_start,
       count(*) AS active_users,
       count(*) FILTER (previous IS NULL) AS new_users,
       count(*) FILTER (previous = week_start - 7) AS retained_users,
       count(*) FILTER (previous < week_start - 7) AS returning_users,
       (SELECT count(*) FROM weeks AS earlier
        WHERE earlier.week_start = weeks.week_start - 7
          AND earlier.next IS DISTINCT FROM weeks.week_start) AS lapsed_users
FROM weeks
GROUP BY week_start
