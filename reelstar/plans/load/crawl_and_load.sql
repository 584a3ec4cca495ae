-- uses: preview_delta
SELECT * EXCLUDE (run_ts, page, pos) FROM preview_delta
