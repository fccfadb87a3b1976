SELECT fetch_no, item_pos, video_id, comment_no, comment, 0::DOUBLE AS sentiment_score
FROM ${stream_collect_comments}
WHERE video_id IN (SELECT video_id FROM ${crawled_videos})
