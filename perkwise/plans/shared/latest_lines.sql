-- uses: accepted_lines
SELECT * FROM accepted_lines
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_ts DESC, line_id DESC) = 1
