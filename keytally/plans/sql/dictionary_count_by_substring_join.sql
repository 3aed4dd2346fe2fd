WITH dict AS (
  SELECT DISTINCT lower(replace(regexp_replace(keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))) AS keyword FROM keyword_dictionary
  WHERE active AND regexp_replace(keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
t AS (SELECT lower(replace(regexp_replace(string_split_regex(value, ',')[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))) AS text FROM tweet_lines)
SELECT d.keyword, count(*)::BIGINT AS n_records
FROM t JOIN dict d ON contains(t.text, d.keyword)
GROUP BY d.keyword ORDER BY d.keyword
