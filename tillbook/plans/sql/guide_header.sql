-- uses: guide_lines
SELECT DISTINCT * EXCLUDE (item, quantity, amount), '0' AS sendstate, '0' AS sendresponse FROM guide_lines
