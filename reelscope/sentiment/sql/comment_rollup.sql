SELECT video_id, count(*) AS comment_rows,
       sum((sentiment_score * 10000)::BIGINT) AS units,
       avg(sentiment_score::DECIMAL(5, 4)) AS avg_sentiment,
       array_to_string((list(comment ORDER BY comment_seq) FILTER (comment IS NOT NULL))[:100],
                       ' | ') AS comments
FROM ${scored_comments} GROUP BY video_id
