-- The valid lines of all receipt line files.
SELECT * EXCLUDE (path) FROM reexported_lines
