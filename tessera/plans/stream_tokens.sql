-- Stream-tokenizer words of every delivered line, trimmed, case kept.
SELECT line_id, word FROM (
  SELECT line_id, regexp_replace(unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r~`!@#$%^&*()+=_:;''",.<>?/\\0-9\[\]{}]+')),
                                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM stream_lines)
WHERE word <> ''
