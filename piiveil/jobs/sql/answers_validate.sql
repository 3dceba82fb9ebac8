SELECT answer_id, table_name, column_name, answer,
       CASE WHEN regexp_matches(answer, '^\s*[012]\s*$')
            THEN CAST(regexp_extract(answer, '[012]') AS INTEGER) END AS pii_code,
       coalesce(regexp_matches(answer, '^\s*[012]\s*$'), false) AS is_valid
FROM review_answers
