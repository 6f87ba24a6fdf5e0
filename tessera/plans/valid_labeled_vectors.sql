-- Valid labelled lines: eight feature doubles and the label (null on test lines).
WITH f AS (SELECT line_no, set_name, line, string_split(line, ',') AS f FROM labeled_lines
           WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '')
SELECT line_no, set_name, list_transform(f[1:8], lambda x: trim(x)::DOUBLE) AS features,
       CASE WHEN set_name = 'train' THEN trim(f[9])::DOUBLE END AS label FROM f
WHERE len(f) = 9 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
