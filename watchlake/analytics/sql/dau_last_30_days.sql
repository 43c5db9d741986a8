SELECT *,
       (200 * total_events + unique_users) // nullif(2 * unique_users, 0) / 100 AS events_per_user
FROM ({{plans/gold_dau}})
WHERE activity_date >= DATE '2025-01-31' - 30
ORDER BY activity_date
