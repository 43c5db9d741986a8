SELECT user_id, event_type, timestamp,
       if(device IS NULL OR device = '', 'unknown', device) AS device,
       if(region IS NULL OR region = '', 'unknown', region) AS region,
       watch_time, content_id
FROM activity_bronze
