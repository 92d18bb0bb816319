-- Staged payments plus every planted row.
-- needs: planted_rows
SELECT * FROM staged UNION ALL SELECT * FROM planted
