-- Occurrences of every non-stop title word when only blank, tab, underscore, CR and LF split words.
SELECT word, count(*)::BIGINT AS cnt FROM (
  SELECT regexp_replace(lower(replace(regexp_replace(unnest(regexp_extract_all(text, '[^ \t\r\n_]+')),
                              '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS word FROM titles)
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'batch')
GROUP BY word
