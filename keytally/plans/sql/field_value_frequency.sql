WITH t AS (SELECT lower(replace(regexp_replace(string_split_regex(value, ',')[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i' || chr(775))) AS value FROM attack_log_lines)
SELECT value, count(*)::BIGINT AS n_records FROM t WHERE value <> ''
GROUP BY value ORDER BY value
