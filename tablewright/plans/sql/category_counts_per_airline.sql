SELECT airline_id, CASE WHEN base_price < 300 THEN 'Budget' WHEN base_price BETWEEN 300 AND 800 THEN 'Standard' ELSE 'Premium' END AS category, count(*)::BIGINT AS flights FROM flights GROUP BY 1, 2
