SELECT video_id, fetch_no, item_pos, query, title, channel, publish_time,
       count(*) OVER (PARTITION BY video_id) AS hit_count
FROM ${all_hits} WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetch_no, item_pos) = 1
