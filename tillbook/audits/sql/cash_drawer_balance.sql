WITH movements AS (
    SELECT localid, pos, opendate::DATE AS day, amount AS cash, 0 AS deposited, false AS is_deposit
    FROM payments WHERE paymentmode = 1
    UNION ALL
    SELECT localid, pos, opendate::DATE, 0, montodeposito, true FROM tickets WHERE documenttype = 'deposit'
),
daily AS (
    SELECT localid, pos, day, coalesce(sum(cash), 0) AS cash, coalesce(sum(deposited), 0) AS deposited,
           bool_or(is_deposit) AS has_deposit
    FROM movements GROUP BY ALL
)
SELECT d.localid, d.pos, d.day AS business_day, d.cash, d.deposited, sum(e.cash - e.deposited) AS balance,
       max(e.day) FILTER (e.has_deposit) AS last_deposit_day
FROM daily d JOIN daily e ON e.localid = d.localid AND e.pos = d.pos AND e.day <= d.day
GROUP BY ALL
