SELECT fetch_no, video_id,
       CASE WHEN NOT usable THEN 'empty'
            WHEN views IS NULL OR likes IS NULL OR comments_count IS NULL THEN 'bad_count'
            ELSE 'ok' END AS status,
       views, likes, comments_count
FROM ${response_counters}
