-- Adds avg_sales to a table named totals, in whole millionths: DuckDB's own mean is a double.
SELECT *,
       ((sign(total_sales) * (((abs(total_sales) * 100)::HUGEINT * 20000 + priced_count)
                              // nullif(2 * priced_count, 0)))::DECIMAL(30, 0) * 0.000001
       )::DECIMAL(16, 6) AS avg_sales
FROM totals
