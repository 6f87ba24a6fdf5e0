-- Every accepted write with the latest of the earlier received writes to its cell.
WITH bad AS (
  SELECT p.put_id FROM cell_puts p LEFT JOIN table_families f USING (table_name, family)
  WHERE f.family IS NULL OR p.value IS NULL
  UNION
  SELECT put_id FROM cell_puts GROUP BY put_id, family, qualifier HAVING count(DISTINCT value) > 1
),
writes AS (
  SELECT DISTINCT put_id, table_name, row_key, family, qualifier, value, put_ts, received_at
  FROM cell_puts WHERE put_id NOT IN (SELECT put_id FROM bad)
),
held AS (
  SELECT *, max({'put_ts': put_ts, 'put_id': put_id, 'value': value}) OVER (
    PARTITION BY table_name, row_key, family, qualifier ORDER BY epoch_us(received_at)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
  FROM writes
)
SELECT put_id, table_name, row_key, family, qualifier, value, put_ts, received_at,
       h.value AS held_value, h.put_ts AS held_put_ts, h.put_id AS held_put_id
FROM held
