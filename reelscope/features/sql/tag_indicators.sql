SELECT DISTINCT video_id, tag, tag_rank, column_name
FROM ${tag_uses} JOIN ${tag_columns} USING (tag)
