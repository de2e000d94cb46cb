-- Active employees with display name and their position in the terminal's list.
SELECT employee, first_name, last_name, first_name || ' ' || last_name AS display_name,
       row_number() OVER (ORDER BY first_name, last_name, employee)::INTEGER AS position
FROM employee WHERE active
