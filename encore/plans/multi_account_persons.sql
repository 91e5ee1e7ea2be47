-- Persons with two or more accounts and their distinct stored city spellings.
SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts,
       count(DISTINCT customer_city) AS city_spellings
FROM customers GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
