-- Titles as the sheet shows them: double quotes turned into single quotes.
SELECT id, replace(title, '"', '''') AS sheet_title FROM archival_object
