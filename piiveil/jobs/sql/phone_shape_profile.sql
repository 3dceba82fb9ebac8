SELECT 'properties' AS table_name, 'owner_phone' AS column_name,
       regexp_replace(owner_phone, '[0-9]', '9', 'g') AS shape, CAST(count(*) AS BIGINT) AS n_values
FROM properties WHERE owner_phone IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'property_contacts', 'phone', regexp_replace(phone, '[0-9]', '9', 'g'), CAST(count(*) AS BIGINT)
FROM property_contacts WHERE phone IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'erasure_requests', 'subject_phone', regexp_replace(subject_phone, '[0-9]', '9', 'g'), CAST(count(*) AS BIGINT)
FROM erasure_requests WHERE subject_phone IS NOT NULL GROUP BY 3
