SELECT h.fetch_no, h.item_pos, h.video_id, r.fetch_no AS stats_fetch_no,
       r.views, r.likes, r.comments_count
FROM ${all_hits} h
LEFT JOIN ${response_counters} r
       ON r.usable AND r.video_id = h.video_id
      AND epoch_us(r.fetched_at) - epoch_us(h.fetched_at) BETWEEN 0 AND 600000000
WHERE h.video_id IS NOT NULL AND h.query = 'shorts'
QUALIFY row_number() OVER (PARTITION BY h.fetch_no, h.item_pos ORDER BY r.fetch_no) = 1
