-- Station members of each archive with their line counts and continent folder.
SELECT archive, member_no, file_path, split_part(archive, '/', 1) AS continent, count(*) AS n_lines
FROM file_lines
WHERE NOT is_dir AND (lower(file_path) LIKE '%.stm' OR lower(file_path) LIKE '%.csv' OR lower(file_path) LIKE '%sm\_%' ESCAPE '\')
GROUP BY archive, member_no, file_path
