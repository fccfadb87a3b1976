SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, channel,
       count(*) AS comment_count, count(*) FILTER (sentiment_score < 0) AS negative_count,
       avg(sentiment_score) AS avg_sentiment
FROM ${scored_comments}
LEFT JOIN (SELECT video_id, first(channel ORDER BY video_seq) AS channel
           FROM videos_raw GROUP BY video_id) USING (video_id)
GROUP BY ALL
