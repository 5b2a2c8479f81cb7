WITH cells AS (
    SELECT 'pos_totals' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_totals)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'tickets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'ticketitems', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ticketitems)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'measure_units', * FROM (SELECT COLUMNS(*)::VARCHAR FROM measure_units)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'discounts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM discounts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'paymentmodes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM paymentmodes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'sheets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sheets)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'dispatchguide', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dispatchguide)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'addresses', * FROM (SELECT COLUMNS(*)::VARCHAR FROM addresses)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('pos_totals', 'tickets', 'ticketitems', 'measure_units', 'discounts', 'payments', 'paymentmodes',
                     'sheets', 'dispatchguide', 'addresses')
GROUP BY table_name, column_name
