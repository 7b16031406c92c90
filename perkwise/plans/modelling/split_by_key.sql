-- uses: showings
SELECT exposure_id, user_id,
    CASE ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 100 < 20
        WHEN true THEN 'test' WHEN false THEN 'train' END AS split
FROM showings
