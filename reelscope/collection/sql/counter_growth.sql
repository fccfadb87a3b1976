WITH readings AS (
    SELECT DISTINCT video_id, fetch_no, epoch_us(fetched_at) AS micros,
           try_cast(trim(items[1].statistics.viewCount) AS BIGINT) AS views
    FROM stats_responses
    WHERE regexp_full_match(items[1].statistics.viewCount, ' *[+-]?[0-9]+ *')
), steps AS (
    SELECT *, views - lag(views) OVER (PARTITION BY video_id ORDER BY micros, fetch_no) AS gain
    FROM readings WHERE views >= 0
)
SELECT video_id, count(*) AS readings,
       first(views ORDER BY micros, fetch_no) AS first_views,
       last(views ORDER BY micros, fetch_no) AS last_views,
       (last_views - first_views) / (nullif(max(micros) - min(micros), 0) / 86400e6)
           AS views_per_day,
       count(*) FILTER (gain < 0) AS falls, max(gain) AS largest_gain
FROM steps GROUP BY video_id
