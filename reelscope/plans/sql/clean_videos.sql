SELECT * EXCLUDE (video_seq)
FROM (SELECT * FROM video_archive QUALIFY video_seq = min(video_seq) OVER (PARTITION BY video_id))
WHERE title IS NOT NULL AND comments IS NOT NULL AND views > 0 AND likes >= 0
  AND comments_count > 0 AND avg_sentiment BETWEEN -1 AND 1 AND NOT isnan(avg_sentiment)
