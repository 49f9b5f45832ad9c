SELECT confidence_tier, count(*) AS detections,
       CAST(CASE confidence_tier WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS INTEGER) AS tier_order
FROM fact GROUP BY confidence_tier
