WITH staged AS (
    SELECT 'loaded' AS stage, * EXCLUDE (video_seq) FROM ${csv_hand_off}
    UNION ALL SELECT 'cleaned', * FROM ${clean_videos}
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM staged)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
), types(column_name, data_type) AS (
    VALUES ('video_id', 'string'), ('title', 'string'), ('channel', 'string'),
           ('publish_time', 'string'), ('views', 'bigint'), ('likes', 'bigint'),
           ('comments_count', 'bigint'), ('avg_sentiment', 'double'), ('comments', 'string')
)
SELECT stage, column_name, data_type, count(cells.stage) AS row_count,
       count(cells.stage) - count(cell) AS missing_count, count(DISTINCT cell) AS distinct_count
FROM (SELECT unnest(['loaded', 'cleaned']) AS stage, * FROM types)
LEFT JOIN cells USING (stage, column_name)
GROUP BY ALL
