SELECT video_id, term, keyword_no, 'keyword_' || term AS column_name, count(*)::INT AS occurrences
FROM ${piece_uses} JOIN ${title_keywords} USING (term)
GROUP BY ALL
