SELECT video_id, if(('0x' || md5(video_id)[:8])::BIGINT % 100 < 20, 'test', 'train') AS split,
       views, likes, comments_count, avg_sentiment, time_period_enc, tag_num
FROM ${clean_features}
