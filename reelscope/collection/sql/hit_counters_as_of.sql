SELECT h.fetch_no, h.item_pos, h.video_id, r.fetch_no AS stats_fetch_no,
       (epoch_us(r.fetched_at) - epoch_us(h.fetched_at)) // 1000000 AS wait_seconds,
       r.views, r.likes, r.comments_count
FROM ${all_hits} h
LEFT JOIN ${response_counters} r
       ON r.usable AND r.video_id = h.video_id AND r.fetched_at >= h.fetched_at
WHERE h.video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY h.fetch_no, h.item_pos ORDER BY r.fetched_at, r.fetch_no) = 1
