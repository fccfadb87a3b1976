SELECT video_id, block_no, count(*)::INT AS comment_count, min(comment_seq) AS first_seq,
       string_agg(comment, ' | ' ORDER BY comment_seq) AS comments
FROM (SELECT *, (row_number() OVER (PARTITION BY video_id ORDER BY comment_seq) + 99) // 100
                    AS block_no
      FROM comments_raw WHERE comment IS NOT NULL)
GROUP BY video_id, block_no
