SELECT video_id, views, likes, comments_count, like_rate, comment_rate, tag_num
FROM ${build_model_table}
