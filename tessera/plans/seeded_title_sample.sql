-- 10,000 seeded draws with replacement of title lines (seed 'alpha-7').
WITH r AS (SELECT line_no, text, row_number() OVER (ORDER BY line_no) - 1 AS rk FROM titles),
n AS (SELECT count(*) AS n FROM titles),
d AS (SELECT i AS draw, ('0x' || substr(md5('alpha-7' || ':' || i::VARCHAR), 1, 15))::BIGINT AS h FROM range(10000) t(i))
SELECT d.draw::BIGINT AS draw, r.line_no, r.text FROM d, n JOIN r ON r.rk = d.h % n.n
