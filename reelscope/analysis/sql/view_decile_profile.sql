SELECT decile, count(*) AS video_count, min(views) AS min_views, max(views) AS max_views,
       sum(views) / sum(sum(views)) OVER () AS view_share, avg(likes / views) AS mean_like_rate,
       avg(avg_sentiment) AS mean_sentiment
FROM (SELECT *, (1 + 10 * (row_number() OVER (ORDER BY views, video_id) - 1)
                        // count(*) OVER ())::INT AS decile
      FROM ${clean_videos})
GROUP BY decile
