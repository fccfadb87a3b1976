SELECT *, false AS appended FROM videos_raw
UNION ALL
SELECT (SELECT coalesce(max(video_seq), 0) FROM videos_raw)
           + row_number() OVER (ORDER BY fetch_no, item_pos),
       * EXCLUDE (fetch_no, item_pos), true
FROM ${crawled_videos}
