WITH posts AS (
  SELECT * FROM tweet_stream WHERE event_kind = 'post'
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY delivery_id) = 1
),
lab AS (SELECT tweet_id, annotator, lower(regexp_replace(sport, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS label FROM sport_labels),
v AS (SELECT tweet_id, label, count(*) AS n FROM lab WHERE label IS NOT NULL GROUP BY 1, 2),
t AS (SELECT tweet_id, sum(n) AS n_labels, max(n) AS top FROM v GROUP BY 1),
w AS (SELECT v.tweet_id, min(v.label) AS label, count(*) AS n_top FROM v JOIN t ON v.tweet_id = t.tweet_id AND v.n = t.top GROUP BY 1),
cons AS (SELECT w.tweet_id, w.label AS sport, t.n_labels FROM w JOIN t USING (tweet_id) WHERE w.n_top = 1),
ev AS (SELECT p.tweet_id, lower(replace(p.text, 'İ', 'i' || chr(775))) AS t, c.sport FROM posts p JOIN cons c USING (tweet_id)),
k AS (SELECT unnest(['shooting', 'swimming', 'badminton', 'basketball', 'boxing', 'cycling', 'football']) AS keyword),
x AS (SELECT k.keyword, ev.sport = k.keyword AS is_k, coalesce(contains(ev.t, k.keyword), false) AS pred FROM ev, k),
a AS (SELECT keyword, count(*) FILTER (WHERE is_k AND pred)::BIGINT AS tp,
        count(*) FILTER (WHERE NOT is_k AND pred)::BIGINT AS fp,
        count(*) FILTER (WHERE is_k AND NOT pred)::BIGINT AS fn FROM x GROUP BY 1)
SELECT k.keyword, coalesce(tp, 0)::BIGINT AS tp, coalesce(fp, 0)::BIGINT AS fp, coalesce(fn, 0)::BIGINT AS fn,
  CASE WHEN coalesce(tp, 0) + coalesce(fp, 0) > 0 THEN tp / (tp + fp) END::DOUBLE AS precision,
  CASE WHEN coalesce(tp, 0) + coalesce(fn, 0) > 0 THEN tp / (tp + fn) END::DOUBLE AS recall
FROM k LEFT JOIN a USING (keyword)
