-- Non-blank adjacency lines that are not valid page lines, as stored.
WITH t AS (SELECT line_no, line, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM link_lines)
SELECT line_no, line FROM t WHERE s <> '' AND NOT regexp_full_match(s, '[0-9]{1,18}:?( +[0-9]{1,18})*')
