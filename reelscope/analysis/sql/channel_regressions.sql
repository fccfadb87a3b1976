SELECT channel, count(*) AS video_count,
       if(min(likes) < max(likes), regr_slope(views, likes), NULL) AS slope,
       if(min(likes) < max(likes), regr_intercept(views, likes), NULL) AS intercept,
       if(min(likes) < max(likes) AND min(views) < max(views), corr(views, likes) ^ 2, NULL) AS r2
FROM ${clean_videos} WHERE channel IS NOT NULL GROUP BY channel
