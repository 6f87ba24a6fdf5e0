-- Every stream line once, trimmed of U+0000..U+0020, blank ones dropped.
SELECT DISTINCT line_id, file_name, line_no, arrived_at, regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
FROM stream_lines
WHERE regexp_matches(text, '[^\x00-\x20]')
