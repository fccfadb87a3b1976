-- The unfitted features of a relation named videos, which the using statement defines.
SELECT *,
       regexp_extract_all(title, '#([\p{L}\p{N}_]+)', 1) AS hashtags,
       if(hashtags = [], ['no_tag'], hashtags) AS tags,
       len(tags)::INT AS tag_num,
       lower(replace(regexp_replace(regexp_replace(regexp_replace(title,
           '#[\p{L}\p{N}_]+', '', 'g'),
           '[^\p{L}\p{N}_\p{Z}\t-\r\x{85}]', '', 'g'),
           '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g'),
           'İ', 'i' || chr(775))) AS clean_title,
       regexp_extract_all(clean_title, '[\p{L}\p{N}_]{2,}') AS words,
       regexp_extract_all(clean_title, '[^\p{Z}\t-\r\x{85}]{2,}') AS pieces,
       if(regexp_full_match(publish_time,
              '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
          try_cast(publish_time AS TIMESTAMPTZ), NULL) AS published_at,
       hour(published_at AT TIME ZONE 'UTC')::INT AS publish_hour,
       CASE WHEN publish_hour BETWEEN 0 AND 6 THEN '凌晨'
            WHEN publish_hour BETWEEN 7 AND 12 THEN '早上'
            WHEN publish_hour BETWEEN 13 AND 18 THEN '中午' ELSE '晚上' END AS time_period,
       likes / views AS like_rate,
       comments_count / views AS comment_rate,
       CASE WHEN like_rate < 0.01e0 THEN '短时长' WHEN like_rate <= 0.05e0 THEN '中时长'
            ELSE '长时长' END AS duration_segment
FROM videos
