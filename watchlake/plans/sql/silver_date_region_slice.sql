SELECT * FROM activity_history
WHERE activity_date BETWEEN DATE '2024-12-20' AND DATE '2025-01-05' AND region IN ('NA', 'EU')
