SELECT unnest(['views', 'likes', 'comments_count', 'avg_sentiment', 'like_rate', 'comment_rate',
               'tag_num']) AS variable
