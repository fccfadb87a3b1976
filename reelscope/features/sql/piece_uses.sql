SELECT * FROM (SELECT video_id, unnest(pieces) AS term FROM ${clean_features})
WHERE term NOT IN (SELECT word FROM stop_words)
