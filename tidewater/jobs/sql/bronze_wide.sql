-- uses: raw_latest
SELECT * EXCLUDE (Dimension, unique_row_id),
       CAST(coalesce(Dimension.A, 0) + coalesce(Dimension.B, 0) AS INTEGER) AS dimension_length,
       CAST(coalesce(Dimension.C, 0) + coalesce(Dimension.D, 0) AS INTEGER) AS dimension_width,
       unique_row_id
FROM raw_latest
