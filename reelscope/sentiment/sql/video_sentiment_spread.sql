SELECT video_id, count(*) FILTER (sentiment_score > 0) AS positive_count,
       count(*) FILTER (sentiment_score = 0) AS neutral_count,
       count(*) FILTER (sentiment_score < 0) AS negative_count,
       avg(sentiment_score) AS avg_sentiment, median(sentiment_score) AS median_sentiment,
       first(comment_seq ORDER BY sentiment_score DESC, comment_seq) AS best_seq,
       first(comment_seq ORDER BY sentiment_score, comment_seq) AS worst_seq
FROM ${score_comments} GROUP BY video_id
