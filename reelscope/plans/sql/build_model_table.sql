WITH target AS (SELECT * FROM ${clean_videos})
SELECT * FROM ${model_features}
