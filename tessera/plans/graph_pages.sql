-- Every page heading a valid line or named as a target.
WITH t AS (SELECT line_no, line, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM link_lines),
p AS (SELECT line_no, regexp_extract(s, '^([0-9]+)', 1)::BIGINT AS page_id,
             list_transform(string_split_regex(s, ' +')[2:], lambda x: x::BIGINT) AS targets
      FROM t WHERE regexp_full_match(s, '[0-9]{1,18}:?( +[0-9]{1,18})*'))
SELECT page_id FROM p UNION SELECT unnest(targets) FROM p
