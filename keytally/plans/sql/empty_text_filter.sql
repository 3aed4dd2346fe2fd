WITH s AS (
  SELECT file_name, byte_offset, value, string_split_regex(value, ',') AS parts
  FROM tweet_lines WHERE regexp_matches(value, '[^\x00-\x20]')
), f AS (
  SELECT file_name, byte_offset, parts,
    CASE WHEN value = '' THEN 1
         ELSE len(parts) - coalesce(list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true) - 1, len(parts)) END AS n_fields
  FROM s
),
t AS (SELECT file_name, byte_offset, lower(replace(regexp_replace(parts[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))) AS text FROM f WHERE n_fields > 10)
SELECT * FROM t WHERE text <> ''
