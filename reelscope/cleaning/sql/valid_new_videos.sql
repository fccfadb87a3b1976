SELECT *
FROM (SELECT * FROM videos_raw QUALIFY video_seq = min(video_seq) OVER (PARTITION BY video_id))
WHERE title IS NOT NULL AND views > 0 AND likes >= 0 AND comments_count > 0
