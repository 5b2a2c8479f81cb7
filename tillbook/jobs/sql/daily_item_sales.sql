-- uses: sales_detail
SELECT closed::DATE AS closing_day, localid, item,
       first(description ORDER BY closed DESC, description DESC) AS description, count(DISTINCT id) AS closure_ids,
       sum(umquantity) AS quantity, sum(grossamount) AS gross, sum(netamount) AS net, sum(taxamount) AS tax,
       sum(discountamount) AS discount
FROM sales_detail
GROUP BY closing_day, localid, item
