SELECT video_id, published_at, publish_hour, time_period, time_period_enc FROM ${clean_features}
