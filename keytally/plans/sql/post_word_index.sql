WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1),
texts AS (SELECT tweet_id, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{M}\p{Nd}]+') AS words FROM posts),
placed AS (SELECT tweet_id, unnest(words) AS word, unnest(range(len(words))) AS position FROM texts)
SELECT word, tweet_id, list(position ORDER BY position) AS positions FROM placed GROUP BY word, tweet_id
