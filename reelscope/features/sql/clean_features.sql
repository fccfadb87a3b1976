WITH videos AS (SELECT * FROM ${clean_videos})
SELECT *, (dense_rank() OVER (ORDER BY time_period) - 1)::INT AS time_period_enc,
       (dense_rank() OVER (ORDER BY duration_segment) - 1)::INT AS duration_segment_enc
FROM ${row_features}
