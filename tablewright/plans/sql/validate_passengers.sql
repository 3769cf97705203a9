SELECT passenger_id, 'first_name_length' AS rule FROM passengers WHERE length(rtrim(first_name)) > 50
UNION ALL SELECT passenger_id, 'last_name_length' FROM passengers WHERE length(rtrim(last_name)) > 50
UNION ALL SELECT passenger_id, 'email_length' FROM passengers WHERE length(rtrim(email)) > 100
UNION ALL SELECT passenger_id, 'email_unique' FROM passengers WHERE email IN (SELECT email FROM passengers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
