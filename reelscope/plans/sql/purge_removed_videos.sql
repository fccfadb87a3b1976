WITH removed AS (
    SELECT video_id, max(fetch_no) AS removed_fetch_no FROM stats_responses WHERE items IS NOT NULL
    GROUP BY video_id HAVING arg_max(len(items), fetch_no) = 0
), stored AS (
    SELECT video_id, true AS is_video FROM videos_raw
    UNION ALL SELECT video_id, false FROM comments_raw
)
SELECT video_id, removed_fetch_no,
       count(removed_fetch_no) FILTER (is_video) AS deleted_video_rows,
       count(removed_fetch_no) FILTER (NOT is_video) AS deleted_comment_rows,
       count(*) FILTER (is_video AND removed_fetch_no IS NULL) AS kept_video_rows,
       count(*) FILTER (NOT is_video AND removed_fetch_no IS NULL) AS kept_comment_rows
FROM stored LEFT JOIN removed USING (video_id)
GROUP BY video_id, removed_fetch_no
