WITH s AS (
  SELECT file_name, byte_offset, value, string_split_regex(value, ',') AS parts
  FROM tweet_lines WHERE regexp_matches(value, '[^\x00-\x20]')
), f AS (
  SELECT file_name, byte_offset, parts,
    CASE WHEN value = '' THEN 1
         ELSE len(parts) - coalesce(list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true) - 1, len(parts)) END AS n_fields
  FROM s
)
SELECT file_name, byte_offset, n_fields::INTEGER AS n_fields, array_to_string(list_slice(parts, 1, n_fields), chr(1)) AS fields_joined FROM f
