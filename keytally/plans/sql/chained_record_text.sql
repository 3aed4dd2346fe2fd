WITH t AS (SELECT file_name, byte_offset, lower(replace(regexp_replace(string_split_regex(value, ',')[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))) AS text FROM tweet_lines)
SELECT file_name, byte_offset, text FROM t WHERE text <> ''
