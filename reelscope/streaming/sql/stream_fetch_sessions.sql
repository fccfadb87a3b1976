WITH gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at))
                  OVER (PARTITION BY video_id ORDER BY fetched_at) AS gap
    FROM ${judged_pages}
)
SELECT video_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS page_count,
       count(*) FILTER (failed) AS failed_pages,
       sum(if(failed, 0, len(texts)))::BIGINT AS thread_count
FROM (SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY video_id ORDER BY fetched_at)
                    AS session_no
      FROM gaps)
GROUP BY video_id, session_no
