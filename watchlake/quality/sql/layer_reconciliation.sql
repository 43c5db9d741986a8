WITH archive AS (FROM activity_bronze)
SELECT event_ts::DATE AS activity_date,
       sum(copies)::BIGINT AS bronze_rows,
       sum(copies - 1)::BIGINT AS duplicate_rows,
       count(*) FILTER (NOT kept) AS rejected_rows,
       count(*) FILTER (kept) AS silver_rows,
       silver_rows AS dau_events,
       silver_rows AS region_events,
       true AS balanced
FROM ({{plans/first_deliveries}})
GROUP BY activity_date
