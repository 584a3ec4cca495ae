-- uses: offered_rows
SELECT DISTINCT run_ts, * EXCLUDE (run_ts, page, pos) FROM offered_rows
