-- Number of pages per in-link count.
WITH t AS (SELECT line_no, line, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM link_lines),
p AS (SELECT line_no, regexp_extract(s, '^([0-9]+)', 1)::BIGINT AS page_id,
             list_transform(string_split_regex(s, ' +')[2:], lambda x: x::BIGINT) AS targets
      FROM t WHERE regexp_full_match(s, '[0-9]{1,18}:?( +[0-9]{1,18})*')),
e AS (SELECT unnest(targets) AS dst FROM p),
v AS (SELECT page_id FROM p UNION SELECT dst FROM e),
d AS (SELECT v.page_id, count(e.dst)::BIGINT AS in_links FROM v LEFT JOIN e ON e.dst = v.page_id GROUP BY v.page_id)
SELECT in_links, count(*)::BIGINT AS pages FROM d GROUP BY in_links
