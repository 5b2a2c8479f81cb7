-- Rounding divides whole ten-thousandths, so that a tie is an exact half and `round_even` sees it as one.
-- uses: keyed_closures, held_lines
WITH sums AS (
    SELECT c.ck,
           coalesce(sum(discountamount) FILTER (documenttype = 'sale'), 0) AS sold_discount,
           coalesce(sum(discountamount) FILTER (documenttype = 'sale-cancel'), 0) AS cancelled_discount,
           coalesce(sum(amount) FILTER (documenttype = 'sale' AND invoicetype = 'TEL'), 0)
             - coalesce(sum(discountamount) FILTER (documenttype = 'sale' AND invoicetype = 'TEL'), 0) AS receipts,
           coalesce(sum(amount) FILTER (documenttype = 'sale' AND invoicetype = 'ICAE'), 0)
             - coalesce(sum(discountamount) FILTER (documenttype = 'sale' AND invoicetype = 'ICAE'), 0) AS invoices
    FROM keyed_closures c LEFT JOIN held_lines USING (ck)
    GROUP BY c.ck
),
netted AS (
    SELECT *, receipts + invoices AS total,
           round_even(receipts * 100000 / 119, 0)::BIGINT * 0.001 AS net_receipts,
           round_even(invoices * 100000 / 119, 0)::BIGINT * 0.001 AS net_invoices,
           round_even(total * 100000 / 119, 0)::BIGINT * 0.001 AS net_total
    FROM sums
)
SELECT c.* EXCLUDE (ck),
       sold_discount::DECIMAL(19,4) AS discountamountsale,
       cancelled_discount::DECIMAL(19,4) AS discountamountsalecancel,
       receipts::DECIMAL(19,4) AS grossamountboleta,
       (round_even((receipts - net_receipts) * 1000, 0)::BIGINT * 0.001)::DECIMAL(19,4) AS taxamountboleta,
       net_receipts::DECIMAL(19,4) AS netamountboleta,
       invoices::DECIMAL(19,4) AS grossamountfactura,
       (round_even((invoices - net_invoices) * 1000, 0)::BIGINT * 0.001)::DECIMAL(19,4) AS taxamountfactura,
       net_invoices::DECIMAL(19,4) AS netamountfactura,
       total::DECIMAL(19,4) AS grossamounttotal,
       (round_even((total - net_total) * 1000, 0)::BIGINT * 0.001)::DECIMAL(19,4) AS taxamounttotal,
       net_total::DECIMAL(19,4) AS netamounttotal,
       '0' AS sendstate, '0' AS sendresponse
FROM keyed_closures c JOIN netted USING (ck)
