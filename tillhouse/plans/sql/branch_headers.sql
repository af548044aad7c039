-- Valid headers with the branch that the master lists for them.
SELECT * FROM valid_headers LEFT JOIN valid_branches ON branch_id = st_branch_id
