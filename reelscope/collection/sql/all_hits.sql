SELECT fetch_no, (n - 1)::INT AS item_pos, fetched_at, query, item.id.videoId AS video_id,
       item.snippet.title AS title, item.snippet.channelTitle AS channel,
       item.snippet.publishedAt AS publish_time
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS n
      FROM (SELECT DISTINCT * FROM search_pages))
