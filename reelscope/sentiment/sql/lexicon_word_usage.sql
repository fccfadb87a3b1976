SELECT token, valence, count(comment_seq) AS occurrences,
       count(DISTINCT comment_seq) AS comment_count, count(DISTINCT video_id) AS video_count
FROM sentiment_lexicon LEFT JOIN ${comment_words} USING (token)
GROUP BY ALL
