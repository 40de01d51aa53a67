-- Each distinct line whose label disagrees with the next calendar term.
-- uses: contradicted_lines
SELECT DISTINCT * FROM contradicted_lines
