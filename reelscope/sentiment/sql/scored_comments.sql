SELECT c.* REPLACE (s.sentiment_score AS sentiment_score)
FROM comments_raw c JOIN ${score_comments} s USING (comment_seq)
