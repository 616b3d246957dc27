-- Every file with its non-empty lines, each as a list of unquoted cells.
SELECT *,
    list_transform(
        list_filter(
            regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> ''
        ),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
            lambda cell: regexp_replace(cell, '^ *"(.*)" *$', '\1')
        )
    ) AS lines
FROM inbox_files
