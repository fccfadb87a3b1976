SELECT video_id, channel, views, count(*) OVER earlier AS earlier_videos,
       avg(views) OVER earlier AS earlier_mean_views, views / earlier_mean_views AS view_ratio
FROM ${clean_features}
WHERE channel IS NOT NULL AND published_at IS NOT NULL
WINDOW earlier AS (PARTITION BY channel ORDER BY epoch_us(published_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
