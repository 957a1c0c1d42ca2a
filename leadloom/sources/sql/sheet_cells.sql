-- Each line with its cells, empty ones as null. A line with broken quoting has no list of cells.
select *, case when line_text similar to '(?s)("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*' then [
    nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
    for cell in regexp_extract_all(line_text || ',', '(?s)("(?:[^"]|"")*"|[^",]*),', 1)
] end as cells
from sheet_lines
