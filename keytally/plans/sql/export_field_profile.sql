WITH s AS (SELECT string_split(rtrim(value, ','), ',') AS parts FROM tweet_lines
           WHERE regexp_matches(value, '[^\x00-\x20]') AND rtrim(value, ',') <> ''),
f AS (SELECT unnest(range(len(parts))) AS position, unnest(parts) AS raw FROM s),
v AS (SELECT position::INTEGER AS position, regexp_replace(regexp_replace(raw, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS value FROM f)
SELECT position, count(*) AS n_lines, count(*) FILTER (WHERE value <> '') AS n_filled,
       count(DISTINCT value) FILTER (WHERE value <> '') AS n_distinct,
       avg(length(value)) FILTER (WHERE value <> '') AS mean_length,
       count(*) FILTER (WHERE regexp_matches(lower(replace(value, 'İ', 'i' || chr(775))), 'shooting|swimming|badminton|basketball|boxing|cycling|football')) AS n_keyword_lines
FROM v GROUP BY position
