WITH judged AS (
    SELECT video_seq, video_id, CASE
        WHEN video_seq > min(video_seq) OVER (PARTITION BY video_id) THEN 'later_copy'
        WHEN title IS NULL THEN 'no_title'
        WHEN views IS NULL THEN 'no_views'
        WHEN comments IS NULL THEN 'no_comments'
        WHEN avg_sentiment IS NULL OR isnan(avg_sentiment) THEN 'no_sentiment'
        WHEN views <= 0 THEN 'bad_views'
        WHEN likes IS NULL OR likes < 0 THEN 'bad_likes'
        WHEN comments_count IS NULL OR comments_count <= 0 THEN 'bad_comments_count'
        WHEN abs(avg_sentiment) > 1 THEN 'bad_sentiment' END AS reason
    FROM video_archive
)
SELECT *, video_id NOT IN (SELECT video_id FROM ${clean_videos}) AS video_lost
FROM judged WHERE reason IS NOT NULL
