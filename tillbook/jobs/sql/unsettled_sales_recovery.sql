-- uses: closure_ranges, sales_with_holders
WITH booked AS (
    SELECT c.*, s.opendate, s.gross
    FROM sales_with_holders s JOIN closure_ranges c ON c.localid = s.localid AND c.pos = s.pos AND c.closed >= s.opendate
    WHERE holders = 0
    QUALIFY row_number() OVER (
        PARTITION BY s.localid, s.pos, s.ticketnumber, s.opendate
        ORDER BY closed, opened NULLS FIRST, ticketnumberopened, ticketnumberclosed, z NULLS FIRST
    ) = 1
),
sums AS (
    SELECT * EXCLUDE (opendate, gross), count(*) AS ticket_count, min(opendate) AS first_ticket, sum(gross) AS gross
    FROM booked GROUP BY ALL
)
SELECT *, (round_even(gross * 100000 / 119, 0)::BIGINT * 0.001)::DECIMAL(38,4) AS net,
       (round_even((gross - net) * 1000, 0)::BIGINT * 0.001)::DECIMAL(38,4) AS tax
FROM sums
