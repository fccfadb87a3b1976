WITH target AS (
    SELECT * EXCLUDE (video_seq) FROM videos_raw
    QUALIFY video_seq = min(video_seq) OVER (PARTITION BY video_id)
), fresh AS (
    SELECT video_id, views, likes, comments_count FROM ${response_counters} WHERE usable
    QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY video_id)
)
SELECT *, 'kept' AS action FROM target ANTI JOIN fresh USING (video_id)
UNION ALL
SELECT video_id, title, channel, publish_time, f.views, f.likes, f.comments_count, 'updated'
FROM target JOIN fresh f USING (video_id)
UNION ALL
SELECT video_id, title, channel, publish_time, views, likes, comments_count, 'inserted'
FROM ${stream_first_seen_videos} JOIN fresh USING (video_id) ANTI JOIN target USING (video_id)
