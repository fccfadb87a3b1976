SELECT (isodow(published_at AT TIME ZONE 'UTC') - 1)::INT AS publish_weekday, publish_hour,
       count(*) AS video_count, avg(views) AS mean_views, median(views) AS median_views,
       avg(avg_sentiment) AS mean_sentiment
FROM ${clean_features}
WHERE published_at IS NOT NULL
GROUP BY ALL
