-- A relation named target, transformed with what is fitted on the clean videos.
WITH fitted AS (
    SELECT min(COLUMNS('^(views|likes|comments_count|like_rate|comment_rate|tag_num)$')) AS "lo_\1",
           max(COLUMNS('^(views|likes|comments_count|like_rate|comment_rate|tag_num)$')) AS "hi_\1",
           list_sort(list(DISTINCT time_period)) AS periods,
           list_sort(list(DISTINCT duration_segment)) AS segments,
           (SELECT coalesce(list(tag ORDER BY tag_rank), []) FROM ${tag_frequencies}
            WHERE selected) AS top_tags,
           (SELECT coalesce(list(term ORDER BY keyword_no), [])
            FROM ${title_keywords}) AS keywords
    FROM ${clean_features}
), videos AS (SELECT * FROM target)
SELECT video_id, title, channel,
       (views - lo_views) / coalesce(nullif(hi_views - lo_views, 0), 1) AS views,
       (likes - lo_likes) / coalesce(nullif(hi_likes - lo_likes, 0), 1) AS likes,
       (comments_count - lo_comments_count)
           / coalesce(nullif(hi_comments_count - lo_comments_count, 0), 1) AS comments_count,
       avg_sentiment,
       list_position(periods, time_period) - 1 AS time_period_enc,
       (tag_num - lo_tag_num) / coalesce(nullif(hi_tag_num - lo_tag_num, 0), 1) AS tag_num,
       list_transform(top_tags, lambda tag: list_contains(tags, tag)::INT) AS tag_flags,
       list_transform(keywords, lambda k: len(list_filter(pieces, lambda w: w = k))::INT)
           AS term_counts,
       (like_rate - lo_like_rate)
           / coalesce(nullif(hi_like_rate - lo_like_rate, 0), 1) AS like_rate,
       (comment_rate - lo_comment_rate)
           / coalesce(nullif(hi_comment_rate - lo_comment_rate, 0), 1) AS comment_rate,
       list_position(segments, duration_segment) - 1 AS duration_segment_enc
FROM ${row_features} LEFT JOIN fitted ON true
