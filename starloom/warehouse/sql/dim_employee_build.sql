SELECT row_number() OVER (ORDER BY person_id) AS employee_key, person_id,
       read_text(full_name) AS full_name, read_text(preferred_name) AS preferred_name,
       read_flag(is_employee) IS TRUE AS is_employee, read_flag(is_salesperson) IS TRUE AS is_salesperson
FROM people
WHERE read_flag(people.is_employee) OR read_flag(people.is_salesperson)
UNION ALL BY NAME
SELECT -1 AS employee_key, 'Unknown' AS full_name, 'Unknown' AS preferred_name,
       false AS is_employee, false AS is_salesperson
