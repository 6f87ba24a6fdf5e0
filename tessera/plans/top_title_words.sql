-- The ten most frequent non-stop title words, ties to the larger word.
WITH c AS (
  SELECT word, count(*)::BIGINT AS cnt FROM (
    SELECT regexp_replace(lower(replace(regexp_replace(unnest(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+')),
                                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS word FROM titles)
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'batch')
  GROUP BY word)
SELECT row_number() OVER (ORDER BY cnt DESC, word DESC)::BIGINT AS position, word, cnt
FROM c ORDER BY cnt DESC, word DESC LIMIT 10
