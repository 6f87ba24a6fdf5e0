-- Integer mean, sum, min, max and variance (with the truncated mean) of the top ten title counts.
WITH c AS (
  SELECT word, count(*)::BIGINT AS cnt FROM (
    SELECT regexp_replace(lower(replace(regexp_replace(unnest(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+')),
                                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS word FROM titles)
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'batch')
  GROUP BY word),
t AS (SELECT cnt FROM c ORDER BY cnt DESC, word DESC LIMIT 10),
s AS (SELECT sum(cnt)::BIGINT AS s, count(*)::BIGINT AS n, min(cnt) AS lo, max(cnt) AS hi FROM t),
m AS (SELECT *, CASE WHEN n > 0 THEN s // n END AS mean FROM s)
SELECT mean::BIGINT AS mean, s AS sum, lo::BIGINT AS min, hi::BIGINT AS max,
       (SELECT CASE WHEN m.n > 0 THEN (sum((cnt - m.mean) * (cnt - m.mean)) // m.n) END FROM t)::BIGINT AS var
FROM m
