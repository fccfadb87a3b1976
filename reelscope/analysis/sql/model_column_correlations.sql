WITH clean AS MATERIALIZED (SELECT * FROM ${clean_features}), cells AS (
    SELECT column_name, views, CASE
        WHEN feature_group = 'tag' THEN list_contains(tags, source_word)::DOUBLE
        WHEN feature_group = 'keyword' THEN len(list_filter(pieces, lambda w: w = source_word))
        ELSE MAP {'likes': likes, 'comments_count': comments_count, 'avg_sentiment': avg_sentiment,
                  'time_period_enc': time_period_enc, 'tag_num': tag_num, 'like_rate': like_rate,
                  'comment_rate': comment_rate, 'duration_segment_enc': duration_segment_enc
                 }[column_name] END AS x
    FROM ${feature_catalog} LEFT JOIN clean ON true
    WHERE feature_group <> 'identifier' AND column_name <> 'views'
)
SELECT column_name, count(views) AS n,
       if(min(x) < max(x) AND min(views) < max(views), corr(x, views), NULL) AS pearson_r
FROM cells GROUP BY column_name
