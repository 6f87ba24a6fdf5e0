-- Latest value of every cell of the accepted puts (by put time, ties to the larger put id).
WITH c AS (SELECT DISTINCT put_id, table_name, row_key, family, qualifier, value, put_ts FROM cell_puts),
f AS (SELECT DISTINCT table_name AS ft, family AS ff FROM table_families),
flags AS (
  SELECT c.put_id, min(c.table_name) AS table_name, min(c.row_key) AS row_key,
         bool_or(f.ff IS NULL) AS undeclared, bool_or(c.value IS NULL) AS nulls
  FROM c LEFT JOIN f ON f.ft = c.table_name AND f.ff = c.family GROUP BY c.put_id),
conf AS (SELECT DISTINCT put_id FROM c GROUP BY put_id, family, qualifier HAVING count(DISTINCT value) > 1),
reasons AS (
  SELECT flags.put_id, table_name, row_key,
         CASE WHEN undeclared THEN 'undeclared_family' WHEN nulls THEN 'null_value'
              WHEN conf.put_id IS NOT NULL THEN 'conflicting_values' END AS reason
  FROM flags LEFT JOIN conf ON conf.put_id = flags.put_id),
ok AS (SELECT * FROM c WHERE put_id IN (SELECT put_id FROM reasons WHERE reason IS NULL)),
latest AS (SELECT table_name, row_key, family, qualifier, value, put_ts, put_id FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY put_ts DESC, put_id DESC) AS rn
  FROM ok) WHERE rn = 1)
SELECT * FROM latest
