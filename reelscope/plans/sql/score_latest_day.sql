SELECT comment_seq, c.video_id, fetch_day,
       if(fetch_day = max(fetch_day) OVER (), s.sentiment_score, c.sentiment_score)
           AS sentiment_score
FROM (SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day FROM comments_raw) c
JOIN ${score_comments} s USING (comment_seq)
