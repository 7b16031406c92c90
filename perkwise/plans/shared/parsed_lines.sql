-- The non-blank delivered lines with their offer fields, which are null for a malformed line.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM offer_lines
    WHERE regexp_matches(line_text, '\S')
), checked AS (
    SELECT *, coalesce(
        json_type(doc) = 'OBJECT'
        AND coalesce(json_type(doc, '$.id'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(doc, '$.offer_type'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(doc, '$.reward'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(doc, '$.difficulty'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(doc, '$.duration'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND coalesce(json_type(doc, '$.channels'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.channels[*]')), false) AS well_formed
    FROM documents
)
SELECT line_id, file_name, delivered_ts, line_text, well_formed,
    CASE WHEN well_formed THEN doc ->> '$.id' END AS id,
    CASE WHEN well_formed THEN doc ->> '$.offer_type' END AS offer_type,
    CASE WHEN well_formed THEN (doc ->> '$.reward')::BIGINT END AS reward,
    CASE WHEN well_formed THEN (doc ->> '$.difficulty')::BIGINT END AS difficulty,
    CASE WHEN well_formed THEN (doc ->> '$.duration')::DOUBLE END AS duration,
    CASE WHEN well_formed AND json_type(doc, '$.channels') = 'ARRAY' THEN doc ->> '$.channels[*]' END AS channels
FROM checked
