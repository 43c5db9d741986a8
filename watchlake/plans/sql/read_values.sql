-- Fragment: the rows of `source` with their timestamp and watch time read.
SELECT *,
       CASE
           WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
               THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
               THEN try_strptime(timestamp, '%d/%m/%Y %H:%M:%S')
           WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
               THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S')
           WHEN regexp_full_match(timestamp, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
               THEN try_strptime(timestamp, '%m-%d-%Y %H:%M:%S')
       END AS event_ts,
       if(regexp_full_match(watch_time, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)\s*'),
          try_cast(watch_time AS DOUBLE), NULL) AS seconds,
       event_ts IS NOT NULL AND coalesce(seconds, 0) >= 0 AS kept
FROM source
