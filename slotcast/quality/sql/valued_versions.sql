-- Ranked raw rows, with their flat columns also packed into one comparable value.
SELECT *, row(*COLUMNS(* EXCLUDE (source_file_name, source_file_ts, ingested_at, dag_run_id, version_rank))) AS flat
FROM {{ranked_versions}}
