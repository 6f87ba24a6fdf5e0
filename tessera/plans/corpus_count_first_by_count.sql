-- Every corpus word with its count (count first) and its place by descending count, then ascending word.
WITH c AS (
  SELECT word, count(*)::BIGINT AS cnt FROM (
    SELECT regexp_replace(lower(replace(regexp_replace(unnest(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+')),
                                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS word FROM stream_lines)
  WHERE word <> '' GROUP BY word)
SELECT row_number() OVER (ORDER BY cnt DESC, word ASC)::BIGINT AS position, cnt, word FROM c
