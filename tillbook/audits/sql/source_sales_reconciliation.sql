-- uses: sales_with_holders
SELECT localid, opendate::DATE AS business_day, count(*) AS sale_count, sum(gross) AS source_gross,
       sum(if(holders = 0, gross, 0)) AS unsettled_gross, sum(gross * greatest(holders - 1, 0)) AS extra_gross,
       sum(gross * holders) AS settled_gross
FROM sales_with_holders
GROUP BY ALL
