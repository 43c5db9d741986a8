WITH weeks AS ({{analytics/active_weeks}}),
     members AS (SELECT user_id, min(week_start) AS cohort_week FROM weeks GROUP BY user_id),
     cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
