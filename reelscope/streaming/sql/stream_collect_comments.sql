SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY fetch_no, n)::INT AS comment_no,
       fetch_no, (n - 1)::INT AS item_pos, comment
FROM (SELECT video_id, fetch_no, unnest(texts) AS comment, generate_subscripts(texts, 1) AS n
      FROM ${judged_pages} WHERE failed_fetch_no IS NULL OR fetch_no < failed_fetch_no)
WHERE comment IS NOT NULL
QUALIFY comment_no <= 100
