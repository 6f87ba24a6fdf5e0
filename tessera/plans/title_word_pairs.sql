-- Neighbouring title words, no stop words, that occur together more often than chance explains.
WITH tokens AS (SELECT line_no, unnest(generate_series(1, len(toks))) AS token_no, unnest(toks) AS token FROM (SELECT line_no, regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+') AS toks FROM titles)),
words AS (SELECT line_no, token_no, regexp_replace(lower(replace(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS word FROM tokens),
neighbours AS (SELECT word AS first, lead(word) OVER (PARTITION BY line_no ORDER BY token_no) AS second FROM words WHERE word <> ''),
stops AS (SELECT word FROM stop_words WHERE list_name = 'batch'),
counts AS (SELECT first, second, count(*) AS cnt FROM neighbours WHERE second IS NOT NULL AND first NOT IN (FROM stops) AND second NOT IN (FROM stops) GROUP BY ALL),
sums AS (SELECT *, sum(cnt) OVER (PARTITION BY first) AS f, sum(cnt) OVER (PARTITION BY second) AS s, sum(cnt) OVER () AS p FROM counts),
cells AS (SELECT *, unnest([[cnt, f, s], [f - cnt, f, p - s], [s - cnt, p - f, s], [p - f - s + cnt, p - f, p - s]])::DOUBLE[] AS c FROM sums),
scores AS (SELECT first, second, cnt, 2 * sum(CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] * p / (c[2] * c[3])) ELSE 0 END) AS score FROM cells WHERE cnt * p > f * s AND cnt >= 2 GROUP BY ALL)
SELECT first, second, cnt, score FROM scores WHERE score >= 10.83
