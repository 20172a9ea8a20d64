WITH counts AS (
  SELECT count(*) AS total_rows,
         count(*) - count(COLUMNS(* EXCLUDE (raw_id, extracted_at, generation_id, source_file_url, source_file_modified)))
  FROM raw_vessel_records
), long AS (
  UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE null_count
)
SELECT column_name, null_count, total_rows,
       CASE WHEN total_rows = 0 THEN NULL
            ELSE CAST(round(CAST(null_count AS DECIMAL(38, 10)) * 100 / total_rows, 2) AS DOUBLE) END
         AS null_percentage
FROM long
