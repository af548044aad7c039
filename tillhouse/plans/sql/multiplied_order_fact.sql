-- The fact that pairs headers and orders by branch, one row per copy with its header's calendar.
SELECT * EXCLUDE (sold),
    year(sold)::VARCHAR AS year, month(sold)::VARCHAR AS month,
    day(sold)::VARCHAR AS day, dayname(sold) AS dayname,
    strftime(sold, '%W') AS week
FROM (SELECT * EXCLUDE (header_dates), unnest(header_dates) AS sold FROM branch_paired_lines)
