-- The cycle table plus an open cycle, numbered after the largest id, for each command day lacking one.
WITH days AS (SELECT DISTINCT CAST(ts AS DATE) AS cycle_date FROM bid_commands),
missing AS (SELECT cycle_date FROM days WHERE cycle_date NOT IN (SELECT cycle_date FROM bid_cycles))
SELECT cycle_id, cycle_date, status, false AS is_new FROM bid_cycles
UNION ALL
SELECT (SELECT coalesce(max(cycle_id), 0) FROM bid_cycles) + row_number() OVER (ORDER BY cycle_date),
       cycle_date, 'open', true
FROM missing
