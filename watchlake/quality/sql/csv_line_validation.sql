WITH lines AS (
    SELECT file_name,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_first,
           1 + list_sum([
               length(part) - length(replace(part, ',', ''))
               FOR part, number IN string_split(line_text, '"') IF number % 2 = 1
           ]) AS fields,
           CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
                WHEN line_text = 'user_id,event_type,timestamp,device,region,watch_time,content_id'
                    THEN 'header'
                WHEN fields < 7 THEN 'short'
                WHEN fields > 7 THEN 'long'
                ELSE 'good' END AS kind
    FROM landing_lines
)
SELECT file_name,
       bool_or(is_first AND kind = 'header') AS header_ok,
       count(*) FILTER (NOT is_first) AS body_lines,
       count(*) FILTER (NOT is_first AND kind = 'blank') AS blank_lines,
       count(*) FILTER (NOT is_first AND kind = 'header') AS header_lines,
       count(*) FILTER (NOT is_first AND kind = 'short') AS short_lines,
       count(*) FILTER (NOT is_first AND kind = 'long') AS long_lines,
       count(*) FILTER (NOT is_first AND kind = 'good') AS good_lines
FROM lines
GROUP BY file_name
