-- The accepted records of the store lists, with their origin. Quotes are taken to be balanced.
WITH texts AS (
    SELECT file_id, landed_at, replace(decode(content, 'ignore'), chr(65533), '') AS text
    FROM landing_files
    WHERE starts_with(path, 'stores/')
), files AS (
    SELECT file_id, landed_at, apply(
        regexp_extract_all(text, '("[^"]*"|[^"\r\n])+'),
        lambda record: apply(
            regexp_extract_all(record || ',', '(("[^"]*"|[^",])*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))) AS records
    FROM texts
), listed AS (
    SELECT file_id, landed_at, records[1] AS header, generate_subscripts(records, 1) AS line_no,
        unnest(records) AS record
    FROM files
), named AS (
    SELECT file_id, landed_at, line_no, apply(
        ['No.', 'Site Code', 'Store Name', 'City', 'Type', 'Region No.', 'Region Name', 'District No.',
            'District Name', 'Opening Date', 'Address', 'Telephone', 'Email', 'ID SM', 'STORE MANAGER',
            'SM HP Number', 'Operational Hours Store for Dine in', 'Operational Hours Store for take away',
            'Community Store', 'DriveThru', 'Reserve', 'Nitro', 'Coffee Forward', 'Delivery Store', 'Ice Cream',
            'Soda Bar', 'MPOS', 'Masterclass', 'Digital Menu Board', '2 Machines', 'Cashless', 'ESB', 'Food App'],
        lambda name: record[list_position(header, name)]) AS f
    FROM listed
    WHERE line_no > 1 AND len(record) >= len(header)
)
SELECT file_id, landed_at, line_no, f[2] AS site_code, f[3] AS store_name, f[4] AS city, f[5] AS type,
    f[6] AS region_no, f[7] AS region_name, f[8] AS district_no, f[9] AS district_name, f[11] AS address,
    f[12] AS telephone, f[13] AS email, f[14] AS id_sm, f[15] AS store_manager, f[16] AS sm_hp_number,
    f[17] AS operational_hours_store_for_dine_in, f[18] AS operational_hours_store_for_take_away,
    f[19] AS community_store, f[20] AS drive_thru, f[21] AS reserve, f[22] AS nitro, f[23] AS coffee_forward,
    f[24] AS delivery_store, f[25] AS ice_cream, f[26] AS soda_bar, f[27] AS mpos, f[28] AS masterclass,
    f[29] AS digital_menu_board, f[30] AS two_machines, f[31] AS cashless, f[32] AS esb, f[33] AS food_app,
    if(regexp_full_match(f[10][:10], '\d{4}-\d\d?-\d\d?'), try_cast(f[10][:10] AS DATE), NULL) AS opening_date,
    year(opening_date)::VARCHAR AS opening_date_year, month(opening_date)::VARCHAR AS opening_date_month,
    day(opening_date)::VARCHAR AS opening_date_day, dayname(opening_date) AS opening_date_dayname,
    strftime(opening_date, '%W') AS opening_date_weeks
FROM named
WHERE list_count(f) = 33 AND (f[10] = '' OR opening_date >= $first_day)
