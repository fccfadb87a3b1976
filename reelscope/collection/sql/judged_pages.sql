SELECT *, min(fetch_no) FILTER (failed) OVER (PARTITION BY video_id) AS failed_fetch_no
FROM (SELECT DISTINCT fetch_no, fetched_at, video_id, error,
             error IS NOT NULL OR items IS NULL AS failed,
             list_transform(items, lambda i: i.snippet.topLevelComment.snippet.textDisplay) AS texts
      FROM comment_pages)
