WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
h AS (SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, unnest(list_distinct(list_filter(list_transform(hashtags, lambda x: lower(replace(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775)))), lambda x: x <> ''))) AS hashtag FROM posts),
c AS (SELECT day, hashtag, count(*)::BIGINT AS n_posts FROM h GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, hashtag) AS rank FROM c)
SELECT day, rank::INTEGER AS rank, hashtag, n_posts FROM r WHERE rank <= 10
