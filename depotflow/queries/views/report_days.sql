-- Every day of the range that the queries load.
SELECT DATE '2020-03-01' + n::INT AS day FROM range(DATE '2025-01-01' - DATE '2020-03-01') t(n)
