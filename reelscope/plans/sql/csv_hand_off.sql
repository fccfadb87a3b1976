SELECT * REPLACE (if(isnan(avg_sentiment), NULL, avg_sentiment) AS avg_sentiment)
FROM video_archive
