SELECT * FROM {{archive_windows}}
