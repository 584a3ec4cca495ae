-- uses: preview_delta
SELECT * EXCLUDE (page, pos) FROM preview_delta
