-- Each stage's output is named after the table that the next stage's statement reads.
WITH videos_raw AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY fetch_no, item_pos) AS video_seq,
           * EXCLUDE (fetch_no, item_pos)
    FROM ${crawled_videos}
), comments_raw AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY fetch_no, item_pos) AS comment_seq, *
    FROM ${collect_comments}
), video_archive AS MATERIALIZED (
    SELECT * FROM ${enrich_videos}
), staged AS (
    SELECT 'hits' AS stage, video_id, NULL::DOUBLE AS avg_sentiment
    FROM ${all_hits} WHERE query = 'shorts'
    UNION ALL SELECT 'videos', video_id, NULL FROM videos_raw
    UNION ALL SELECT 'comments', video_id, NULL FROM comments_raw
    UNION ALL SELECT 'enriched', video_id, avg_sentiment FROM video_archive
    UNION ALL SELECT unnest(['cleaned', 'model']), video_id, avg_sentiment FROM ${clean_videos}
)
SELECT stage, count(video_id) AS row_count, count(DISTINCT video_id) AS video_count,
       avg(avg_sentiment) AS mean_sentiment
FROM (SELECT unnest(['hits', 'videos', 'comments', 'enriched', 'cleaned', 'model']) AS stage)
LEFT JOIN staged USING (stage)
GROUP BY stage
