WITH pages AS (
    SELECT query, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day,
           count(DISTINCT fetch_no) AS page_count
    FROM search_pages GROUP BY ALL
), hits AS (
    SELECT query, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, video_id,
           row_number() OVER (PARTITION BY video_id ORDER BY fetch_no, item_pos) = 1
               AND video_id NOT IN (SELECT video_id FROM videos_raw) AS is_new
    FROM ${all_hits} WHERE video_id IS NOT NULL
)
SELECT query, fetch_day, page_count, count(video_id) AS hit_count,
       count(DISTINCT video_id) AS video_count, count(*) FILTER (is_new) AS new_videos
FROM pages LEFT JOIN hits USING (query, fetch_day)
GROUP BY ALL
