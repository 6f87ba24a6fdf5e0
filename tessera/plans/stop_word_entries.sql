-- Distinct entries of every stop list, exactly as written.
SELECT DISTINCT list_name, word FROM stop_words
