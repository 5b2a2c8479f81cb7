-- uses: sold_scans
SELECT localid, isodow(opendate)::INT AS iso_weekday, hour(opendate)::INT AS hour_of_day,
       count(DISTINCT (pos, ticketnumber, opendate)) AS ticket_count, count(DISTINCT opendate::DATE) AS day_count,
       coalesce(sum(signednationalamount), 0) AS scanned, scanned::DOUBLE / ticket_count AS mean_ticket,
       max(registers) AS peak_registers
FROM (SELECT *, count(DISTINCT pos) OVER (PARTITION BY localid, date_trunc('hour', opendate)) AS registers
      FROM sold_scans)
GROUP BY localid, iso_weekday, hour_of_day
