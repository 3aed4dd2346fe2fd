WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
w AS (SELECT tweet_id, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM posts)
SELECT word, count(*)::BIGINT AS n_occurrences, count(DISTINCT tweet_id)::BIGINT AS n_posts FROM w GROUP BY 1
