SELECT video_id, like_rate, comment_rate, duration_segment, duration_segment_enc
FROM ${clean_features}
