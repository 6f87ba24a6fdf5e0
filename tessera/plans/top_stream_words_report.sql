-- One report line of the top ten normalized stream words, counts ascending.
WITH w AS (SELECT regexp_replace(lower(replace(word, 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS word FROM (SELECT regexp_replace(unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r~`!@#$%^&*()+=_:;''",.<>?/\\0-9\[\]{}]+')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM stream_lines) WHERE word <> ''),
c AS (SELECT word, count(*)::BIGINT AS cnt FROM w WHERE word NOT IN (SELECT word FROM stop_words WHERE list_name = 'stream') GROUP BY word),
t AS (SELECT row_number() OVER (ORDER BY cnt DESC, word ASC) AS position, word, cnt FROM c ORDER BY cnt DESC, word ASC LIMIT 10)
SELECT 'top-words = [ ' || coalesce(string_agg('(' || word || ' , ' || cnt::VARCHAR || ')', ' , ' ORDER BY position DESC), '') || ' ]' AS report FROM t
