-- uses: sales_header
WITH calendar AS (
    SELECT localid, unnest(generate_series(min(closed::DATE), max(closed::DATE), INTERVAL 1 DAY))::DATE AS closing_day
    FROM sales_header GROUP BY localid
),
daily AS (
    SELECT c.localid, closing_day, coalesce(sum(grossamounttotal), 0) AS gross
    FROM calendar c LEFT JOIN sales_header h ON h.localid = c.localid AND closed::DATE = closing_day
    GROUP BY ALL
)
SELECT d.*, sum(e.gross) FILTER (e.closing_day > d.closing_day - 7) AS gross_7_days,
       sum(e.gross) FILTER (e.closing_day >= date_trunc('month', d.closing_day)) AS month_to_date,
       d.gross::DOUBLE / nullif(sum(e.gross) FILTER (e.closing_day = d.closing_day - 7), 0) AS week_ratio
FROM daily d JOIN daily e ON e.localid = d.localid AND e.closing_day <= d.closing_day
GROUP BY d.localid, d.closing_day, d.gross
