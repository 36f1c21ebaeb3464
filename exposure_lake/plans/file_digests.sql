-- SHA-256 of every landed file's bytes, empty files included.
SELECT file_id, length, lower(sha256(content)) AS content_sha256 FROM scan_files
