SELECT tag, count(*) AS occurrences, count(DISTINCT video_id) AS video_count,
       row_number() OVER (ORDER BY count(*) DESC, tag) AS tag_rank, tag_rank <= 20 AS selected
FROM ${tag_uses} GROUP BY tag
