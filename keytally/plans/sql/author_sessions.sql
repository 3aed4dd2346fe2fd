WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
o AS (SELECT author_id, posted_at,
        CASE WHEN lag(posted_at) OVER (PARTITION BY author_id ORDER BY posted_at) IS NULL
               OR epoch_us(posted_at) - epoch_us(lag(posted_at) OVER (PARTITION BY author_id ORDER BY posted_at)) > 1800000000
             THEN 1 ELSE 0 END AS brk
      FROM posts WHERE posted_at IS NOT NULL),
s AS (SELECT *, sum(brk) OVER (PARTITION BY author_id ORDER BY posted_at ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT author_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*)::BIGINT AS n_posts
FROM s GROUP BY author_id, sid
