WITH r AS (
  SELECT request_id, received_at, nullif(lower(trim(subject_email)), '') AS subject,
         lower(trim(scope)) AS scope_n, lower(trim(status)) AS status_n
  FROM erasure_requests)
SELECT subject,
       arg_min(request_id, (received_at, request_id)) AS first_request_id,
       CAST(count(*) AS BIGINT) AS n_requests,
       list_sort(list(DISTINCT scope_n) FILTER (WHERE scope_n IS NOT NULL)) AS scopes,
       coalesce(bool_or(status_n = 'open'), false) AS is_open
FROM r WHERE subject IS NOT NULL GROUP BY subject
