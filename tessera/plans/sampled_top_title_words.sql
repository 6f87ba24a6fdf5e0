-- Top 20 non-stop words over 10,000 seeded draws of title lines, ties to the smaller word.
WITH r AS (SELECT line_no, text, row_number() OVER (ORDER BY line_no) - 1 AS rk FROM titles),
n AS (SELECT count(*) AS n FROM titles),
d AS (SELECT i AS draw, ('0x' || substr(md5('alpha-7' || ':' || i::VARCHAR), 1, 15))::BIGINT AS h FROM range(10000) t(i)),
s AS (SELECT r.text FROM d, n JOIN r ON r.rk = d.h % n.n),
c AS (
  SELECT word, count(*)::BIGINT AS cnt FROM (
    SELECT regexp_replace(lower(replace(regexp_replace(unnest(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+')),
                                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS word FROM s)
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'batch')
  GROUP BY word)
SELECT row_number() OVER (ORDER BY cnt DESC, word ASC)::BIGINT AS position, word, cnt
FROM c ORDER BY cnt DESC, word ASC LIMIT 20
