WITH silver AS ({{plans/silver_build}}),
     limits (dataset, max_length) AS (
         VALUES ('dau', NULL), ('watch_time_per_content', 20), ('region_engagement', 10),
                ('device_distribution', 20)
     )
SELECT dataset,
       count(total_events) AS row_count,
       count(total_events) FILTER (dataset != 'dau' AND label IS NULL) AS null_rows,
       count(*) FILTER (length(label) > max_length) AS too_long_rows,
       0::BIGINT AS duplicate_keys,
       null_rows + too_long_rows = 0 AS loadable
FROM limits LEFT JOIN ({{plans/stacked_metrics}}) USING (dataset)
GROUP BY dataset
