WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
m AS (SELECT author_id, unnest(list_distinct(list_filter(list_transform(mentions, lambda x: lower(replace(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775)))), lambda x: x <> ''))) AS screen_name FROM posts)
SELECT screen_name, count(*)::BIGINT AS n_posts, count(DISTINCT author_id)::BIGINT AS n_authors FROM m GROUP BY 1
