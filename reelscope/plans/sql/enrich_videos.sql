SELECT v.*, comments, avg_sentiment FROM videos_raw v LEFT JOIN ${comment_rollup} USING (video_id)
