WITH RECURSIVE top AS MATERIALIZED (
    SELECT tag, tag_rank::INT AS tag_rank FROM ${tag_frequencies} WHERE selected
), named(tag, tag_rank, column_name, taken) AS (
    SELECT NULL::VARCHAR, 0, 'tag_num', []::VARCHAR[]
    UNION ALL
    SELECT top.tag, top.tag_rank,
           list_filter(
               list_transform(range(22),
                              lambda n: 'tag_' || top.tag || repeat('__' || top.tag_rank, n)),
               lambda name: lower(name) NOT IN list_append(taken, lower(column_name)))[1],
           list_append(taken, lower(column_name))
    FROM named JOIN top ON top.tag_rank = named.tag_rank + 1
)
SELECT tag, tag_rank, column_name FROM named WHERE tag_rank > 0
