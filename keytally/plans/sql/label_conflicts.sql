WITH lab AS (SELECT tweet_id, annotator, lower(regexp_replace(sport, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS label FROM sport_labels)
SELECT tweet_id, list_sort(list_distinct(list(label))) AS labels, count(*)::BIGINT AS n_annotators
FROM lab WHERE label IS NOT NULL GROUP BY 1 HAVING count(DISTINCT label) >= 2
