SELECT video_id, count(*) AS comment_rows, count(DISTINCT comment) AS distinct_texts,
       avg(sentiment_score) AS mean_all, avg(sentiment_score) FILTER (copy = 1) AS mean_distinct
FROM (SELECT *, row_number() OVER (PARTITION BY video_id, comment) AS copy
      FROM ${scored_comments} WHERE comment IS NOT NULL)
GROUP BY video_id
