WITH uses AS (
    SELECT video_id, fetched_at, unnest(regexp_extract_all(title, '#([\p{L}\p{N}_]+)', 1)) AS tag
    FROM ${all_hits} WHERE video_id IS NOT NULL
), windowed AS (
    SELECT *, to_timestamp((floor(epoch(fetched_at) / 21600) - unnest(range(4))) * 21600)
                  AS window_start
    FROM uses
)
SELECT window_start, tag,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY count(DISTINCT video_id) DESC, tag)::INT AS tag_rank,
       count(DISTINCT video_id) AS video_count
FROM windowed GROUP BY window_start, tag
QUALIFY tag_rank <= 20
