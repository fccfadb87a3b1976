WITH uses AS (
    SELECT date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS publish_month, tag,
           count(*) AS occurrences
    FROM ${tag_uses} WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT u.publish_month, u.tag,
       row_number() OVER (PARTITION BY u.publish_month ORDER BY u.occurrences DESC, u.tag)::INT
           AS tag_rank,
       u.occurrences, coalesce(p.occurrences, 0) AS previous_occurrences
FROM uses u
LEFT JOIN uses p ON p.tag = u.tag AND p.publish_month = u.publish_month - INTERVAL 1 MONTH
QUALIFY tag_rank <= 20
