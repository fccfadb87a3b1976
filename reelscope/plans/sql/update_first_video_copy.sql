SELECT video_seq, video_id, if(is_first, avg_sentiment, NULL) AS avg_sentiment,
       if(is_first, comments, NULL) AS comments
FROM (SELECT *, video_seq = min(video_seq) OVER (PARTITION BY video_id) AS is_first
      FROM ${enrich_videos})
