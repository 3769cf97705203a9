WITH p AS (SELECT passenger_id, email, lower(trim(email)) AS clean FROM passengers),
judged AS (
    SELECT *, coalesce(clean <> '' AND email <> clean
                       AND (EXISTS (SELECT 1 FROM p o WHERE o.email = p.clean)
                            OR EXISTS (SELECT 1 FROM p o WHERE o.clean = p.clean AND o.passenger_id < p.passenger_id)),
                       FALSE) AS refused
    FROM p
)
SELECT passenger_id, CASE WHEN refused OR clean = '' THEN email ELSE clean END AS email, refused FROM judged
