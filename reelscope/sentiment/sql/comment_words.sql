WITH pieces AS (
    SELECT comment_seq, video_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
    FROM (SELECT *, list_filter(regexp_split_to_array(comment, '[\p{Z}\t-\r\x{85}]'),
                                lambda part: length(part) > 1) AS parts
          FROM comments_raw)
)
SELECT comment_seq, video_id, n, if(length(core) >= 2, core, piece) AS written,
       lower(written) AS token
FROM (SELECT *, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core FROM pieces)
