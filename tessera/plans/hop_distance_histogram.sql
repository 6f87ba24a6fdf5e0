-- Pages per hop distance from page 1, with one null row for the unreachable pages.
WITH RECURSIVE t AS (SELECT line_no, line, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM link_lines),
p AS (SELECT line_no, regexp_extract(s, '^([0-9]+)', 1)::BIGINT AS page_id,
             list_transform(string_split_regex(s, ' +')[2:], lambda x: x::BIGINT) AS targets
      FROM t WHERE regexp_full_match(s, '[0-9]{1,18}:?( +[0-9]{1,18})*')),
e AS (SELECT DISTINCT page_id AS src, unnest(targets) AS dst FROM p),
v AS (SELECT page_id FROM p UNION SELECT dst FROM e),
bfs(id, d) AS (SELECT page_id, 0 FROM v WHERE page_id = 1
               UNION SELECT e.dst, bfs.d + 1 FROM bfs JOIN e ON e.src = bfs.id WHERE bfs.d < 64),
dist AS (SELECT v.page_id, min(bfs.d)::BIGINT AS distance FROM v LEFT JOIN bfs ON bfs.id = v.page_id GROUP BY v.page_id)
SELECT distance, count(*)::BIGINT AS pages FROM dist GROUP BY distance
