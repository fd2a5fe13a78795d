-- The cells that count as a line's stops: the ends of its links.
SELECT DISTINCT line_no, unnest([from_cell, to_cell]) AS cell FROM line_links
