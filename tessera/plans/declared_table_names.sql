-- Names of the declared tables.
SELECT DISTINCT table_name FROM table_families
