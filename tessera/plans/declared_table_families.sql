-- Declared (table, family) pairs.
SELECT DISTINCT table_name, family FROM table_families
