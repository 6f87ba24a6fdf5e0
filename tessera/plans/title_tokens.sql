-- Raw tokens of each title line at the batch delimiters, numbered from 1 within the line.
SELECT line_no, unnest(generate_series(1, len(toks)))::BIGINT AS token_no, unnest(toks) AS token
FROM (SELECT line_no, regexp_extract_all(text, '[^ \t\r\n,;.?!\-:@\[\](){}_*/]+') AS toks FROM titles)
