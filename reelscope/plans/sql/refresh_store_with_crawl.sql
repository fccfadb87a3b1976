WITH merged AS MATERIALIZED (SELECT * EXCLUDE (action) FROM ${upsert_crawl_into_store}),
all_comments AS MATERIALIZED (
    SELECT row_number() OVER () AS comment_seq, * FROM (
        SELECT video_id, comment, false AS added FROM comments_raw
        UNION ALL
        SELECT video_id, comment, true
        FROM ${stream_collect_comments} ANTI JOIN comments_raw USING (video_id, comment))
), scores AS (
    WITH comments_raw AS (SELECT * FROM all_comments) SELECT * FROM ${score_comments}
), totals AS (
    SELECT video_id, count(*) AS comment_rows, count(*) FILTER (added) AS added_comments,
           avg(sentiment_score) AS avg_sentiment
    FROM all_comments JOIN scores USING (comment_seq, video_id)
    GROUP BY video_id HAVING count(comment) > 0
)
SELECT * FROM merged JOIN totals USING (video_id)
WHERE title IS NOT NULL AND views > 0 AND comments_count > 0 AND likes >= 0
