-- The records of partners' JSON files, with the name of their file.
SELECT * EXCLUDE (file_path, line_no), string_split(file_path, '/')[-1] AS file_name
FROM ${partner_json_records}
