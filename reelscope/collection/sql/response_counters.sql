SELECT fetch_no, fetched_at, video_id, s IS NOT NULL AS usable,
       counts[1] AS views, counts[2] AS likes, counts[3] AS comments_count
FROM (
    SELECT *, list_transform([s.viewCount, s.likeCount, s.commentCount], lambda c: CASE
                  WHEN s IS NULL THEN NULL
                  WHEN c IS NULL THEN 0
                  WHEN regexp_full_match(c, ' *[+-]?[0-9]+ *') THEN try_cast(trim(c) AS BIGINT)
              END) AS counts
    FROM (SELECT DISTINCT fetch_no, fetched_at, video_id, items[1].statistics AS s
          FROM stats_responses)
)
