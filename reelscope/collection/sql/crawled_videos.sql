SELECT h.fetch_no, item_pos, video_id, title, channel, publish_time, views, likes, comments_count
FROM ${all_hits} h
JOIN (SELECT * FROM ${response_counters} WHERE usable
      QUALIFY fetch_no = min(fetch_no) OVER (PARTITION BY video_id)) USING (video_id)
WHERE query = 'shorts'
