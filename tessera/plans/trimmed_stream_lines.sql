-- Every delivered line trimmed of U+0000..U+0020, blank ones dropped.
SELECT line_id, file_name, line_no, t AS text FROM (
  SELECT *, regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM stream_lines) WHERE t <> ''
