WITH v AS (
  SELECT table_name, column_name,
         CAST(regexp_extract(answer, '[012]') AS INTEGER) AS code
  FROM review_answers WHERE regexp_matches(answer, '^\s*[012]\s*$'))
SELECT table_name, column_name, list_sort(list(DISTINCT code)) AS codes,
       CAST(count(*) AS BIGINT) AS n_valid
FROM v GROUP BY table_name, column_name
HAVING count(DISTINCT code) >= 2
