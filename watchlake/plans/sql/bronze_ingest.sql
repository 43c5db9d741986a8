WITH body AS (
    SELECT file_name, line_text
    FROM landing_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
), split AS (
    SELECT file_name,
           [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM body
    WHERE trim(line_text, ' ') != ''
)
SELECT fields[1] AS user_id, fields[2] AS event_type, fields[3] AS timestamp, fields[4] AS device,
       fields[5] AS region, fields[6] AS watch_time, fields[7] AS content_id,
       '2025-05-17T02:00:00' AS _ingestion_ts, file_name AS _source_file
FROM split
