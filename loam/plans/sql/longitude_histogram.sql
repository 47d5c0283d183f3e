-- Sensor longitudes in 100 equal bins between the smallest and largest; the last bin is closed.
WITH l AS (SELECT longitude AS x FROM sensors WHERE longitude IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM l),
b AS (
    SELECT CASE WHEN r.hi = r.lo THEN 0
                ELSE least(CAST(floor((l.x - r.lo) / ((r.hi - r.lo) / 100.0)) AS INTEGER), 99) END AS bin
    FROM l, r
), c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * ((r.hi - r.lo) / 100.0) AS bin_lo,
       r.lo + (g.bin + 1) * ((r.hi - r.lo) / 100.0) AS bin_hi, coalesce(c.n, 0) AS n
FROM r, range(0, 100) AS g(bin) LEFT JOIN c ON c.bin = g.bin
