WITH videos AS (
    SELECT false AS is_old, * FROM ${valid_new_videos}
    UNION ALL BY NAME
    (WITH videos_raw AS (SELECT * FROM video_archive)
     SELECT true AS is_old, * FROM ${valid_new_videos})
), cells AS (
    UNPIVOT (SELECT is_old, COLUMNS('^(views|likes|comments_count|.*_rate|tag_num)$')::DOUBLE
             FROM ${row_features})
    ON COLUMNS(* EXCLUDE (is_old)) INTO NAME feature VALUE x
), shares AS (
    SELECT *, count(*) FILTER (is_old) OVER upto / count(*) FILTER (is_old) OVER whole
            - count(*) FILTER (NOT is_old) OVER upto / count(*) FILTER (NOT is_old) OVER whole
               AS gap,
           x NOT BETWEEN min(x) FILTER (is_old) OVER whole AND max(x) FILTER (is_old) OVER whole
               AS outside
    FROM cells WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (is_old) AS old_videos, count(*) FILTER (NOT is_old) AS new_videos,
       if(least(old_videos, new_videos) > 0, max(abs(gap)), NULL) AS ks_distance,
       if(least(old_videos, new_videos) > 0, count(*) FILTER (outside), NULL) AS outside_range
FROM (SELECT unnest(['views', 'likes', 'comments_count', 'like_rate', 'comment_rate', 'tag_num'])
          AS feature)
LEFT JOIN shares USING (feature)
GROUP BY feature
