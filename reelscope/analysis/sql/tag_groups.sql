WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT video_id, tag FROM ${tag_uses}
    WHERE tag IN (SELECT tag FROM ${tag_frequencies} WHERE NOT selected)
), links AS MATERIALIZED (
    SELECT DISTINCT a.tag, b.tag AS other FROM uses a JOIN uses b USING (video_id)
), reached(tag, origin) AS (
    SELECT tag, tag FROM links GROUP BY tag HAVING tag = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (tag) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_tag) AS group_size
FROM (SELECT tag, min(origin) AS group_tag FROM reached GROUP BY tag)
