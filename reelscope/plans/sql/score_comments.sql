WITH words AS (
    SELECT *, regexp_matches(written, '\p{Lu}') AND NOT regexp_matches(written, '\p{Ll}') AS caps
    FROM ${comment_words}
    LEFT JOIN sentiment_lexicon USING (token) LEFT JOIN sentiment_modifiers USING (token)
), roles AS (
    SELECT *, if(caps AND NOT bool_and(caps) OVER (PARTITION BY comment_seq), 0.733e0, 0) AS shout,
           min(n) FILTER (token = 'but') OVER (PARTITION BY comment_seq) AS but
    FROM words
), effects AS (
    SELECT *, if(valence IS NULL AND kind = 'booster', weight + shout, 0) AS boost,
           if(valence IS NULL AND (kind = 'negator' OR contains(token, 'n''t')), -0.74e0, 1) AS flip
    FROM roles
), valued AS (
    SELECT comment_seq, kind, CASE WHEN n < but THEN 0.5 WHEN n > but THEN 1.5 ELSE 1 END AS stress,
           valence + sign(valence) * shout AS v0,
           (v0 + sign(v0) * lag(boost, 1, 0) OVER w) * lag(flip, 1, 1) OVER w AS v1,
           (v1 + sign(v1) * lag(boost, 2, 0) OVER w * 0.95) * lag(flip, 2, 1) OVER w AS v2,
           (v2 + sign(v2) * lag(boost, 3, 0) OVER w * 0.9) * lag(flip, 3, 1) OVER w AS v3
    FROM effects WINDOW w AS (PARTITION BY comment_seq ORDER BY n)
), sums AS (
    SELECT comment_seq, sum(v3 * stress) AS total
    FROM valued WHERE kind IS DISTINCT FROM 'booster' GROUP BY comment_seq
), emphasised AS (
    SELECT comment_seq, video_id, total,
           len(regexp_extract_all(comment, '!')) AS bangs,
           len(regexp_extract_all(comment, '\?')) AS asks,
           total + sign(total) * (0.292 * least(bangs, 4)
               + CASE WHEN asks > 3 THEN 0.96 WHEN asks > 1 THEN 0.18 * asks ELSE 0 END) AS s
    FROM comments_raw LEFT JOIN sums USING (comment_seq)
)
SELECT comment_seq, video_id,
       if(abs(total) > 1e-9, round(s / sqrt(s * s + 15), 4), 0) AS sentiment_score
FROM emphasised
