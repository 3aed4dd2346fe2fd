WITH s AS (
  SELECT file_name, value,
    list_reverse(string_split_regex(value, ',')) AS rev
  FROM tweet_lines
), c AS (
  SELECT file_name, value,
    CASE WHEN value = '' THEN 1
         ELSE len(rev) - coalesce(list_position(list_transform(rev, lambda x: x <> ''), true) - 1, len(rev)) END AS n_fields
  FROM s
), k AS (
  SELECT file_name,
    CASE WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank'
         WHEN n_fields <= 10 THEN 'short'
         WHEN lower(replace(regexp_replace(string_split_regex(value, ',')[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))) = '' THEN 'empty_text'
         ELSE 'kept' END AS cls
  FROM c
)
SELECT file_name, count(*)::BIGINT AS n_lines,
  count(*) FILTER (WHERE cls = 'blank')::BIGINT AS n_blank,
  count(*) FILTER (WHERE cls = 'short')::BIGINT AS n_short,
  count(*) FILTER (WHERE cls = 'empty_text')::BIGINT AS n_empty_text,
  count(*) FILTER (WHERE cls = 'kept')::BIGINT AS n_kept
FROM k GROUP BY file_name
