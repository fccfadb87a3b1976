WITH target AS (SELECT *, NULL AS avg_sentiment FROM ${valid_new_videos})
SELECT * EXCLUDE (title, channel, avg_sentiment) FROM ${model_features}
