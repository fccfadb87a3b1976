WITH videos AS (
    SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stops FROM videos_raw
)
SELECT video_seq, tags, tag_num, clean_title,
       list_filter(words, lambda word: NOT list_contains(stops, word)) AS terms
FROM ${row_features}
