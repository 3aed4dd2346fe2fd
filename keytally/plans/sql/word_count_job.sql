SELECT word, count(*)::BIGINT AS n_occurrences
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM tweet_lines)
GROUP BY word ORDER BY word
