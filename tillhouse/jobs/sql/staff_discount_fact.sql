-- The staff discount table.
SELECT * EXCLUDE (extract_date), true AS part_disc FROM valid_staff_discounts
