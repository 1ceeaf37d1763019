SELECT employee_id, (years - (DATE '2024-02-01' - to_years(years) < birth_date)::INT)::INT AS age
FROM (SELECT *, (2024 - year(birth_date))::INT AS years FROM employees)
WHERE age < 18
