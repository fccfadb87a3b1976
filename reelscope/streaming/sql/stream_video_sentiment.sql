SELECT video_id, count(*) AS comment_count, avg(sentiment_score) AS avg_sentiment,
       max(fetched_at) AS last_fetched_at
FROM ${scored_comments} GROUP BY video_id
