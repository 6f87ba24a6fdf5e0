-- Title lines trimmed of U+0000..U+0020 at both ends, empty ones dropped.
SELECT line_no, t AS text FROM (
  SELECT line_no, regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM titles)
WHERE t <> ''
