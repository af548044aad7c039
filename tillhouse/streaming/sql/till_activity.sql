-- Distinct till actions in one-hour windows that start every quarter hour.
WITH actions AS (
    SELECT DISTINCT transaction_number, type_trans, datetime_trans
    FROM valid_till_actions
    WHERE transaction_number <> '' AND type_trans <> ''
), windows AS (
    SELECT type_trans,
        time_bucket(INTERVAL 15 MINUTE, datetime_trans) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM actions
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, type_trans, count(*) AS actions
FROM windows
GROUP BY ALL
