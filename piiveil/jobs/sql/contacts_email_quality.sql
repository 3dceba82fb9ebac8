SELECT contact_id,
  CASE WHEN email IS NULL THEN 'null'
       WHEN trim(email) = '' THEN 'empty'
       WHEN regexp_full_match(trim(email), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}') THEN 'valid'
       WHEN regexp_matches(trim(email), '[;,]')
        AND list_bool_and(list_transform(regexp_split_to_array(trim(email), '[;,]'),
              lambda p: regexp_full_match(trim(p), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')))
       THEN 'multiple'
       ELSE 'invalid' END AS email_class
FROM property_contacts
