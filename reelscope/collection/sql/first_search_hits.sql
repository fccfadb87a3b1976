SELECT query, row_number() OVER (PARTITION BY query ORDER BY fetch_no, item_pos)::INT AS hit_no,
       fetch_no, item_pos, video_id, title
FROM ${all_hits}
WHERE video_id IS NOT NULL
QUALIFY hit_no <= 100
