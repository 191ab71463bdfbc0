WITH releases AS (FROM indicator_releases), edits AS (FROM override_edits)
SELECT DATE '2024-01-01' AS as_of, * FROM (
    WITH indicator_releases AS (FROM releases WHERE received_at < '2024-01-01 00:00:00+00'),
         override_edits AS (FROM edits WHERE received_at < '2024-01-01 00:00:00+00')
    SELECT * FROM ({{merged_regional_totals}}))
UNION ALL
SELECT DATE '2024-04-01' AS as_of, * FROM (
    WITH indicator_releases AS (FROM releases WHERE received_at < '2024-04-01 00:00:00+00'),
         override_edits AS (FROM edits WHERE received_at < '2024-04-01 00:00:00+00')
    SELECT * FROM ({{merged_regional_totals}}))
UNION ALL
SELECT DATE '2024-07-01' AS as_of, * FROM (
    WITH indicator_releases AS (FROM releases WHERE received_at < '2024-07-01 00:00:00+00'),
         override_edits AS (FROM edits WHERE received_at < '2024-07-01 00:00:00+00')
    SELECT * FROM ({{merged_regional_totals}}))
UNION ALL
SELECT DATE '2024-10-01' AS as_of, * FROM (
    WITH indicator_releases AS (FROM releases WHERE received_at < '2024-10-01 00:00:00+00'),
         override_edits AS (FROM edits WHERE received_at < '2024-10-01 00:00:00+00')
    SELECT * FROM ({{merged_regional_totals}}))
UNION ALL
SELECT DATE '2025-01-01' AS as_of, * FROM (
    WITH indicator_releases AS (FROM releases WHERE received_at < '2025-01-01 00:00:00+00'),
         override_edits AS (FROM edits WHERE received_at < '2025-01-01 00:00:00+00')
    SELECT * FROM ({{merged_regional_totals}}))
