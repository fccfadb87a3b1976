SELECT coalesce(f.time_period, 'all') AS time_period,
       coalesce(f.duration_segment, 'all') AS duration_segment, count(*) AS video_count,
       avg(views) AS mean_views, median(views) AS median_views, avg(avg_sentiment) AS mean_sentiment
FROM ${clean_features} f
GROUP BY CUBE (f.time_period, f.duration_segment)
HAVING count(*) > 0
