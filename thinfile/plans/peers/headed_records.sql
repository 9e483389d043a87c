-- uses: uploads
-- The lines that fit their header, with the texts of the twelve known columns and the other cells.
SELECT
    {'upload_id': upload_id, 'line_no': line_no} AS applicant_id,
    [nullif(cells[list_position(header, name)], '') FOR name IN inputs || ['loan_repaid']] AS texts,
    [
        header[n] || '=' || cells[n] FOR n IN generate_series(1, len(header))
        IF NOT list_contains(inputs || ['loan_repaid'], header[n])
            OR list_position(header, header[n]) < n
    ] AS extra_cells
FROM uploads AS line
WHERE line.texts IS NOT NULL
  AND csv_line <> (SELECT csv_line FROM uploads WHERE upload_id = line.upload_id AND line_no = 1)
