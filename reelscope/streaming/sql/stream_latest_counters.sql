SELECT video_id, fetch_no, fetched_at, views, likes, comments_count
FROM ${response_counters}
WHERE views IS NOT NULL AND likes IS NOT NULL AND comments_count IS NOT NULL
QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY video_id)
