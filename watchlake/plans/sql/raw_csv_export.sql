SELECT nullif(COLUMNS(* EXCLUDE (_ingestion_ts, _source_file)), '') FROM activity_bronze
