WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
)
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, count(*)::BIGINT AS n_posts,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(posted_at) > 3600000000)::BIGINT AS n_late,
  floor(max(epoch_us(received_at) - epoch_us(posted_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM posts GROUP BY 1
