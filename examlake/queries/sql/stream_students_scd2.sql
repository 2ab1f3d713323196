-- with: students_scd2
SELECT * FROM students_scd2
