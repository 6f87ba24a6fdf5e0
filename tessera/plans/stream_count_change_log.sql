-- Rows (word, 1) .. (word, c) for every stream word seen c times.
SELECT word, unnest(generate_series(1, cnt))::BIGINT AS cnt FROM (
  SELECT word, count(*)::BIGINT AS cnt FROM (SELECT regexp_replace(unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r~`!@#$%^&*()+=_:;''",.<>?/\\0-9\[\]{}]+')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM stream_lines) WHERE word <> '' GROUP BY word)
