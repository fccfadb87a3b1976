WITH clean AS MATERIALIZED (SELECT * FROM ${clean_features}),
listed(column_name, place, feature_group, source_word) AS (
    VALUES ('video_id', 1, 'identifier', NULL), ('title', 2, 'identifier', NULL),
           ('channel', 3, 'identifier', NULL), ('views', 4, 'scaled', NULL),
           ('likes', 5, 'scaled', NULL), ('comments_count', 6, 'scaled', NULL),
           ('avg_sentiment', 7, 'sentiment', NULL), ('time_period_enc', 8, 'encoded', NULL),
           ('tag_num', 9, 'scaled', NULL), ('like_rate', 301, 'scaled', NULL),
           ('comment_rate', 302, 'scaled', NULL), ('duration_segment_enc', 303, 'encoded', NULL)
    UNION ALL SELECT column_name, 100 + tag_rank, 'tag', tag FROM ${tag_columns}
    UNION ALL SELECT 'keyword_' || term, 200 + keyword_no, 'keyword', term
    FROM ${title_keywords}
)
SELECT column_name, row_number() OVER (ORDER BY place)::INT AS column_no,
       feature_group, source_word,
       CASE column_name
           WHEN 'time_period_enc' THEN (SELECT list_sort(list(DISTINCT time_period)) FROM clean)
           WHEN 'duration_segment_enc'
               THEN (SELECT list_sort(list(DISTINCT duration_segment)) FROM clean) END AS labels,
       min_value, max_value,
       if(column_name = 'channel', (SELECT count(channel) FROM clean), (SELECT count(*) FROM clean))
           AS non_null_count
FROM listed
LEFT JOIN ${describe_core_variables} ON variable = column_name AND feature_group = 'scaled'
