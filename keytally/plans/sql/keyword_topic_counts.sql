WITH topics AS (
  SELECT DISTINCT topic, lower(replace(regexp_replace(keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))) AS keyword FROM keyword_dictionary
  WHERE active AND topic IS NOT NULL AND regexp_replace(keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
t AS (SELECT row_number() OVER () AS line_no, lower(replace(regexp_replace(string_split_regex(value, ',')[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))) AS text FROM tweet_lines)
SELECT topic, count(DISTINCT line_no)::BIGINT AS n_records
FROM t JOIN topics ON contains(t.text, topics.keyword)
GROUP BY topic
