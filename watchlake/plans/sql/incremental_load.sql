SELECT * FROM activity_bronze WHERE _ingestion_ts > ({{plans/high_water_mark}})
