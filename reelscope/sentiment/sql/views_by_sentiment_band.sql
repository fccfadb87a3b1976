SELECT least(floor(4 * units / (10000 * r.comment_rows)), 3)::INT AS band, count(*) AS video_count,
       sum(r.comment_rows)::BIGINT AS comment_rows, avg(views) AS mean_views,
       median(views) AS median_views, sum(likes) / sum(views) AS like_rate
FROM ${valid_new_videos} JOIN ${comment_rollup} r USING (video_id)
WHERE comments IS NOT NULL
GROUP BY band
