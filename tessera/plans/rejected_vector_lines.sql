-- Non-blank lines of either vector file that do not parse.
WITH s AS (SELECT line_no, line, string_split(line, ',') AS f FROM spec_lines
           WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''),
l AS (SELECT line_no, line, string_split(line, ',') AS f FROM labeled_lines
      WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '')
SELECT 'spec_lines' AS source, line_no, line FROM s
WHERE NOT (len(f) = 12 AND list_bool_and(list_transform(f[2:], lambda x: regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))))
UNION ALL
SELECT 'labeled_lines', line_no, line FROM l
WHERE NOT (len(f) = 9 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))))
