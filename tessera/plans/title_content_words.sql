-- Normalized title words that are not entries of the batch stop list.
SELECT line_no, token_no, word FROM (
  SELECT line_no, token_no, regexp_replace(lower(replace(regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS word
  FROM (SELECT line_no, unnest(generate_series(1, len(toks)))::BIGINT AS token_no, unnest(toks) AS token
        FROM (SELECT line_no, regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+') AS toks FROM titles)))
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'batch')
