WITH subtotal_rows AS (
    SELECT file_path, sheet_idx, row_idx,
        lag(row_idx, 1, 7) OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) AS previous_row
    FROM grid_labels WHERE block_text = 'Total'),
numbers AS (
    SELECT *, try_cast(val AS DECIMAL(20, 4)) AS amount
    FROM grid_kept_cells WHERE place > 2 AND service_date IS NOT NULL AND kind = 'number')
SELECT *, stated = computed AS agrees
FROM (
    SELECT file_path, sheet_idx, row_idx, col_idx, service_date, amount AS stated, (
        SELECT coalesce(sum(above.amount), 0)::DECIMAL(20, 4) FROM numbers above
        WHERE (above.file_path, above.sheet_idx, above.col_idx) = (n.file_path, n.sheet_idx, n.col_idx)
            AND above.row_idx > s.previous_row AND above.row_idx < s.row_idx) AS computed
    FROM numbers n JOIN subtotal_rows s USING (file_path, sheet_idx, row_idx))
