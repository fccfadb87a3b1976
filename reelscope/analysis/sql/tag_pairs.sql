WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS videos
    FROM (SELECT video_id, views, unnest(list_distinct(hashtags)) AS tag FROM ${clean_features})
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS video_count, avg(a.views) AS mean_views,
       count(*) / (max(a.videos + b.videos) - count(*)) AS jaccard
FROM uses a JOIN uses b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY ALL
