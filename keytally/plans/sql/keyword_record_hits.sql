WITH t AS (SELECT file_name, byte_offset, lower(replace(regexp_replace(string_split_regex(value, ',')[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))) AS text FROM tweet_lines)
SELECT t.file_name, t.byte_offset, k.keyword
FROM t JOIN (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword) k ON contains(t.text, k.keyword)
