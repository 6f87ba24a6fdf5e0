-- The ten best titles for each query by BM25, equal scores in the order of the titles.
WITH queries AS (SELECT unnest(['first way', 'Grüt sélvar', 'the PORTAL home', 'café-bar', '夜河', 'of the']) AS text),
texts AS (SELECT 'title' AS kind, text FROM (SELECT DISTINCT text FROM titles) UNION ALL SELECT 'query', text FROM queries),
words AS (SELECT kind, text, regexp_replace(lower(replace(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS word FROM (SELECT kind, text, unnest(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+')) AS token FROM texts)),
content AS (SELECT * FROM words WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'batch')),
postings AS (SELECT text, word, count(*) AS f, sum(count(*)) OVER (PARTITION BY text) AS m FROM content WHERE kind = 'title' GROUP BY text, word),
totals AS (SELECT count(DISTINCT text) AS d, sum(f) / count(DISTINCT text) AS a FROM postings),
holders AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
asked AS (SELECT DISTINCT text AS query, word FROM content WHERE kind = 'query'),
scores AS (
  SELECT query, text, round(sum(ln(1 + (d - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * m / a)), 6) AS score
  FROM asked JOIN postings USING (word) JOIN holders USING (word), totals GROUP BY query, text)
SELECT query, row_number() OVER w AS position, text, score FROM scores
WINDOW w AS (PARTITION BY query ORDER BY score DESC, encode(text)) QUALIFY position <= 10
