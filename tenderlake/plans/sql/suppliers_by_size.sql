SELECT size, COUNT(*) AS suppliers FROM suppliers GROUP BY size
