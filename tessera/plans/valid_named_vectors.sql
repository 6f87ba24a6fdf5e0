-- Valid spec lines: the first field as written, then the eleven numbers as doubles.
WITH f AS (SELECT line_no, line, string_split(line, ',') AS f FROM spec_lines
           WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '')
SELECT line_no, f[1] AS name, list_transform(f[2:], lambda x: trim(x)::DOUBLE) AS features FROM f
WHERE len(f) = 12 AND list_bool_and(list_transform(f[2:], lambda x: regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
