SELECT CAST(submitted_at AS DATE) AS day, language,
       CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE regexp_matches(review_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')) AS BIGINT) AS n_email,
       CAST(count(*) FILTER (WHERE regexp_matches(review_text, '\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{4}')) AS BIGINT) AS n_phone
FROM guest_reviews
GROUP BY 1, 2
