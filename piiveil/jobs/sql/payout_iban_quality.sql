SELECT account_id, upper(replace(iban, ' ', '')) AS iban_clean,
       coalesce(regexp_full_match(upper(replace(iban, ' ', '')), '[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}'), false)
         AS is_well_formed
FROM payout_accounts
