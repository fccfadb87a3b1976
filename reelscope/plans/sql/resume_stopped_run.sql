SELECT v.* EXCLUDE (video_seq), avg_sentiment
FROM ${valid_new_videos} v JOIN ${comment_rollup} USING (video_id)
WHERE comments IS NOT NULL
