-- Resolved amount, type, agency and municipality of every monthly transfer element.
WITH resolved AS (
/*resolved_transfer_fields*/
)
SELECT file_name, pos, transfer_amount, transfer_type, source_agency, municipality_code FROM resolved
