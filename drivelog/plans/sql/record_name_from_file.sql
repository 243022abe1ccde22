-- Recording name of each landing file.
SELECT file_name, split_part(file_name, '.', 1) AS record_name FROM recording_files
