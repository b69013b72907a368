-- Stored assignments with the operator's name freed of case and spacing.
SELECT *, upper(replace(trim(regexp_replace(operator_name, ' +', ' ', 'g'), ' '), 'ß', 'ss')) AS driver
FROM stored_operators
WHERE driver <> ''
