SELECT delivery_id, received_at, event_kind, tweet_id, posted_at, author_id, author, lang, text, hashtags, mentions, retweet_of, retweet_count, like_count, client, CAST(timezone('UTC', received_at) AS DATE) AS received_day
FROM tweet_stream QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY received_at) = 1
