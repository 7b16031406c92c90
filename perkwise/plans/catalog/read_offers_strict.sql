-- uses: parsed_lines
SELECT l.file_name, count(p.line_id) AS n_lines,
    min(p.line_id) FILTER (NOT p.well_formed) AS first_bad_line_id,
    first_bad_line_id IS NULL AS loaded,
    CASE WHEN loaded THEN n_lines ELSE 0 END AS n_loaded
FROM offer_lines l LEFT JOIN parsed_lines p ON p.line_id = l.line_id
GROUP BY l.file_name
