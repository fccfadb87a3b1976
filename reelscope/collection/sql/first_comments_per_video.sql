SELECT comment_seq, video_id,
       row_number() OVER (PARTITION BY video_id ORDER BY comment_seq)::INT AS comment_no, comment
FROM comments_raw
WHERE video_id IN (SELECT video_id FROM videos_raw)
QUALIFY comment_no <= 100
