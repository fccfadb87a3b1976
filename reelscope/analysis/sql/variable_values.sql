UNPIVOT (SELECT video_id, views AS label,
                COLUMNS('^(views|likes|comments_count|avg_sentiment|.*_rate|tag_num)$')::DOUBLE,
                time_period_enc::DOUBLE AS time_period_enc
         FROM ${clean_features})
ON COLUMNS(* EXCLUDE (video_id, label)) INTO NAME variable VALUE x
