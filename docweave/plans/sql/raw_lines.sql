-- All lines of the eight exports tagged with their table.
SELECT 'fin_district' AS source, line FROM fin_district
UNION ALL
SELECT 'fin_client' AS source, line FROM fin_client
UNION ALL
SELECT 'fin_disp' AS source, line FROM fin_disp
UNION ALL
SELECT 'fin_card' AS source, line FROM fin_card
UNION ALL
SELECT 'fin_account' AS source, line FROM fin_account
UNION ALL
SELECT 'fin_loan' AS source, line FROM fin_loan
UNION ALL
SELECT 'fin_order' AS source, line FROM fin_order
UNION ALL
SELECT 'fin_trans' AS source, line FROM fin_trans
