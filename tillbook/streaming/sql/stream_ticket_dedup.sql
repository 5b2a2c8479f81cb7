-- uses: keyed_tickets
SELECT DISTINCT * EXCLUDE (received) FROM keyed_tickets
