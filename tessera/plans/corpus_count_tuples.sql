-- '(word,count)' text of every corpus word count.
SELECT '(' || word || ',' || count(*)::VARCHAR || ')' AS line FROM (
  SELECT regexp_replace(lower(replace(regexp_replace(unnest(regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+')),
                              '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS word FROM stream_lines)
WHERE word <> ''
GROUP BY word
