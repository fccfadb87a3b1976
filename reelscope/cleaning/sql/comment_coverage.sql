SELECT video_id, coalesce(v.n, 0) AS video_rows, coalesce(c.n, 0) AS comment_rows, comments_count,
       if(comments_count > 0, comment_rows / comments_count, NULL) AS coverage,
       CASE WHEN v.n IS NULL THEN 'no_video' WHEN c.n IS NULL THEN 'no_comments' ELSE 'matched' END
           AS status
FROM (SELECT video_id, count(*) AS n, first(comments_count ORDER BY video_seq) AS comments_count
      FROM videos_raw GROUP BY video_id) v
FULL JOIN (SELECT video_id, count(*) AS n FROM comments_raw GROUP BY video_id) c USING (video_id)
