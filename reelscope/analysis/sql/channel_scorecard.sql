SELECT channel, count(*) AS video_count, sum(views)::BIGINT AS total_views,
       median(views) AS median_views, sum(likes) / sum(views) AS like_rate,
       avg(avg_sentiment) AS mean_sentiment,
       first(video_id ORDER BY views DESC, video_id) AS top_video_id,
       rank() OVER (ORDER BY sum(views) DESC) AS channel_rank
FROM ${clean_videos} WHERE channel IS NOT NULL GROUP BY channel
