-- The valid rows of the branch master, typed.
WITH trimmed AS (SELECT branch_id, regexp_replace(COLUMNS(* EXCLUDE (branch_id)), $padding) FROM branches)
SELECT * REPLACE (branch_profile::BIGINT AS branch_profile)
FROM trimmed
WHERE regexp_full_match(branch_profile, $int)
