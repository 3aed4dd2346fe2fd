WITH lab AS (SELECT tweet_id, annotator, lower(regexp_replace(sport, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS label FROM sport_labels),
v AS (SELECT tweet_id, label, count(*) AS n FROM lab WHERE label IS NOT NULL GROUP BY 1, 2),
t AS (SELECT tweet_id, sum(n) AS n_labels, max(n) AS top FROM v GROUP BY 1),
w AS (SELECT v.tweet_id, min(v.label) AS label, count(*) AS n_top FROM v JOIN t ON v.tweet_id = t.tweet_id AND v.n = t.top GROUP BY 1),
cons AS (SELECT w.tweet_id, w.label AS sport, t.n_labels FROM w JOIN t USING (tweet_id) WHERE w.n_top = 1)
SELECT l.annotator, count(*)::BIGINT AS n_labels, count(c.sport)::BIGINT AS n_compared,
  count(*) FILTER (WHERE l.label = c.sport)::BIGINT AS n_agree,
  CASE WHEN count(c.sport) > 0 THEN (count(*) FILTER (WHERE l.label = c.sport)) / count(c.sport) END::DOUBLE AS agreement
FROM lab l LEFT JOIN (SELECT * FROM cons WHERE n_labels >= 2) c USING (tweet_id)
WHERE l.label IS NOT NULL GROUP BY 1
