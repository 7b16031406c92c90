-- uses: latest_lines
SELECT * EXCLUDE (delivered_ts) FROM latest_lines
