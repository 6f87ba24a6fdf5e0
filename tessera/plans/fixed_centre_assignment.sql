-- Nearest of the first four valid spec vectors (by line number) for every valid spec vector.
WITH f AS (SELECT line_no, line, string_split(line, ',') AS f FROM spec_lines
           WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''),
v AS (SELECT line_no, f[1] AS name, list_transform(f[2:], lambda x: trim(x)::DOUBLE) AS features FROM f
      WHERE len(f) = 12 AND list_bool_and(list_transform(f[2:], lambda x: regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))),
c AS (SELECT (row_number() OVER (ORDER BY line_no) - 1)::INTEGER AS cluster, features AS centre FROM v ORDER BY line_no LIMIT 4),
d AS (SELECT v.line_no, v.name, v.features, c.cluster,
             list_sum(list_transform(generate_series(1, len(v.features)), lambda i: (v.features[i] - c.centre[i]) * (v.features[i] - c.centre[i]))) AS dist
      FROM v, c),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY dist, cluster) AS rn FROM d) WHERE rn = 1)
SELECT line_no, name, cluster FROM a
