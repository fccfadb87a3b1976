SELECT term, occurrences, video_count,
       if(chosen, row_number() OVER (PARTITION BY chosen ORDER BY term), NULL)::INT AS keyword_no
FROM (SELECT term, count(*) AS occurrences, count(DISTINCT video_id) AS video_count,
             row_number() OVER (ORDER BY count(*) DESC, term) <= 15 AS chosen
      FROM ${term_uses} GROUP BY term)
