WITH lab AS (SELECT tweet_id, annotator, lower(regexp_replace(sport, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS label FROM sport_labels),
v AS (SELECT tweet_id, label, count(*) AS n FROM lab WHERE label IS NOT NULL GROUP BY 1, 2),
t AS (SELECT tweet_id, sum(n)::BIGINT AS n_labels, max(n)::BIGINT AS top FROM v GROUP BY 1),
w AS (SELECT v.tweet_id, min(v.label) AS label, count(*) AS n_top FROM v JOIN t ON v.tweet_id = t.tweet_id AND v.n = t.top GROUP BY 1)
SELECT a.tweet_id, CASE WHEN w.n_top = 1 THEN w.label END AS sport,
  coalesce(t.n_labels, 0)::BIGINT AS n_labels, coalesce(t.top, 0)::BIGINT AS n_votes
FROM (SELECT DISTINCT tweet_id FROM lab) a LEFT JOIN t USING (tweet_id) LEFT JOIN w USING (tweet_id)
