WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
)
SELECT nullif(lower(replace(regexp_replace(client, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))), '') AS client, count(*)::BIGINT AS n_posts,
  count(DISTINCT author_id)::BIGINT AS n_authors
FROM posts GROUP BY 1
