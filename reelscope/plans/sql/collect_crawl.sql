SELECT v.*, comments, avg_sentiment
FROM ${crawled_videos} v
LEFT JOIN (SELECT video_id, string_agg(comment, ' | ' ORDER BY comment_no) AS comments,
                  avg(sentiment_score) AS avg_sentiment
           FROM ${collect_comments} GROUP BY video_id) USING (video_id)
