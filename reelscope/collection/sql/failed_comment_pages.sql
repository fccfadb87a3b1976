SELECT video_id, failed_fetch_no, first(error ORDER BY fetch_no) FILTER (NOT kept) AS error,
       count(*) FILTER (kept) AS kept_pages, count(*) FILTER (NOT kept) AS dropped_pages,
       coalesce(sum(list_count(texts)) FILTER (kept), 0)::BIGINT AS kept_texts,
       coalesce(sum(list_count(texts)) FILTER (NOT kept), 0)::BIGINT AS dropped_texts
FROM (SELECT *, fetch_no < failed_fetch_no AS kept FROM ${judged_pages})
WHERE failed_fetch_no IS NOT NULL
GROUP BY video_id, failed_fetch_no
