-- Headers with their calendar and branch attributes.
SELECT transaction_number, st_transaction_date, st_year, st_month, st_day, st_dayname, st_week, st_branch_id,
    branch_id, branch_sap, branch_name, branch_profile
FROM branch_headers
