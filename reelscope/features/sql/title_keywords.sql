SELECT term, row_number() OVER (ORDER BY term)::INT AS keyword_no
FROM (SELECT term FROM ${piece_uses} GROUP BY term ORDER BY count(*) DESC, term LIMIT 15)
