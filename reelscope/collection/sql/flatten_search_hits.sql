SELECT fetch_no, item_pos, row_number() OVER (ORDER BY fetch_no, item_pos) AS hit_no,
       query, video_id, title, channel, publish_time
FROM ${all_hits}
