-- uses: stored_rows, preview_delta
SELECT * FROM stored_rows
UNION ALL
SELECT * EXCLUDE (run_ts, page, pos) FROM preview_delta
