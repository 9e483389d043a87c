-- Lines with their unquoted cells, which are null if the quoting is broken.
SELECT *, if(
    regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),)+'),
    [
        if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ],
    NULL
) AS cells
FROM {rows}
