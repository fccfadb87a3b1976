SELECT tag, count(*) AS video_count, avg(views) AS mean_views, median(views) AS median_views,
       avg(avg_sentiment) AS mean_sentiment,
       mean_views / ((max(all_views) - sum(views)) / nullif(max(all_videos) - count(*), 0)) AS lift
FROM (SELECT *, unnest(list_distinct(tags)) AS tag
      FROM (SELECT *, sum(views) OVER () AS all_views, count(*) OVER () AS all_videos
            FROM ${clean_features}))
GROUP BY tag
