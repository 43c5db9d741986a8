-- Fragment: the saved mark.
SELECT coalesce(max(last_ingestion_ts), '1970-01-01T00:00:00') FROM load_checkpoints
