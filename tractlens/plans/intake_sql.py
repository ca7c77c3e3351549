"""DuckDB SQL for the jobs that ingest and profile delivered loan files."""

from tractlens.schemas import COLUMN_TYPES, LOAN_COLUMNS

_EXPECTED_COLUMNS = str(list(LOAN_COLUMNS))
_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'NULL', 'null')"

_PARSED_FILES_CTE = """
WITH split AS (
    SELECT *, CASE WHEN len(regexp_extract_all(line_text, '"')) % 2 = 0 THEN [
            trim(replace(regexp_replace(field, '(?s)^ *"(.*)" *$', '\\1'), '""', '"'), ' ')
            FOR field IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)
        ] END AS fields
    FROM loan_file_lines WHERE trim(line_text, ' ') <> ''
), files AS (
    SELECT file_name, names, coalesce(list_contains(names, 'record_num_sf_ctf'), false) AS readable
    FROM (SELECT DISTINCT file_name FROM loan_file_lines)
    LEFT JOIN (SELECT file_name, fields AS names FROM split WHERE line_no = 1) USING (file_name)
), records AS (
    FROM split JOIN files USING (file_name) WHERE line_no > 1
), header_fields AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM files
)"""


def _field_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _value(name: str) -> str:
    sql_type = COLUMN_TYPES[name].simpleString()
    fraction_pattern = "[0-9]" if sql_type.startswith("decimal") else "0"
    is_number = (
        rf"regexp_full_match({_field_sql(name)}, '[+-]?[0-9]+(\.{fraction_pattern}+)?')"
    )
    return f"CASE WHEN {is_number} THEN TRY_CAST({_field_sql(name)} AS {sql_type}) END"


_INVALID_COLUMN_NAMES = ", ".join(
    f"CASE WHEN {_field_sql(name)} NOT IN {_NULL_TOKENS} AND {name} IS NULL THEN '{name}' END"
    for name in sorted(LOAN_COLUMNS)
)

_VALIDATED_RECORDS_CTE = f"""{_PARSED_FILES_CTE}, judged AS (
    SELECT *, concat_ws(',', {_INVALID_COLUMN_NAMES}) AS bad_names,
        CASE WHEN NOT readable THEN 'header'
             WHEN len(fields) IS DISTINCT FROM len(names) THEN 'shape'
             WHEN bad_names <> '' THEN 'value' END AS reason
    FROM (SELECT *, {", ".join(f"{_value(name)} AS {name}" for name in LOAN_COLUMNS)} FROM records)
)"""

LOAN_FILES_INGEST = f"""{_VALIDATED_RECORDS_CTE}
SELECT file_name, line_no, {", ".join(LOAN_COLUMNS)} FROM judged WHERE reason IS NULL
"""

LOAN_FILES_REJECTS = f"""{_VALIDATED_RECORDS_CTE}
SELECT file_name, line_no, reason, CASE WHEN reason = 'value' THEN bad_names END AS bad_columns
FROM judged WHERE reason IS NOT NULL
"""

SOURCE_PREVIEW = f"""{_PARSED_FILES_CTE}
SELECT file_name,
       CASE WHEN NOT readable THEN 'unreadable' WHEN line_no IS NULL THEN 'empty' ELSE 'ok' END
           AS status,
       line_no, line_text
FROM files
LEFT JOIN (SELECT file_name, line_no, line_text FROM records WHERE readable) USING (file_name)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 5
"""

SOURCE_FILE_SHAPES = f"""{_PARSED_FILES_CTE}
SELECT file_name, (SELECT count(*) FROM records r WHERE r.file_name = f.file_name) AS data_lines,
       len(names)::INT AS column_count, array_to_string(names, '|') AS column_names,
       CASE WHEN names IS NOT NULL
            THEN len([name FOR name IN {_EXPECTED_COLUMNS} IF NOT list_contains(names, name)])::INT END
           AS missing_columns,
       len([name FOR name IN names IF NOT list_contains({_EXPECTED_COLUMNS}, name)])::INT AS extra_columns
FROM files f
"""

HEADER_NAMES = f"{_PARSED_FILES_CTE} FROM header_fields"

INFER_FILE_SCHEMAS = rf"""{_PARSED_FILES_CTE}, cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM records WHERE len(fields) = len(names)
)
SELECT file_name, h.column_no, column_name, count(cell) AS n_values,
    CASE WHEN n_values = 0 THEN NULL
         WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')
                       AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
             THEN 'double'
         ELSE 'string' END AS inferred_type
FROM header_fields h
LEFT JOIN (FROM cells WHERE cell NOT IN {_NULL_TOKENS}) USING (file_name, column_no)
GROUP BY file_name, h.column_no, column_name
"""

LOAD_FILES_WITHOUT_SCHEMA = f"""{_PARSED_FILES_CTE}, cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1)::INT AS column_no,
           unnest([if(field IN {_NULL_TOKENS}, NULL, field) FOR field IN fields]) AS cell
    FROM records WHERE len(fields) = len(names)
)
SELECT file_name, line_no, column_no, column_name,
       if(inferred_type = 'bigint', TRY_CAST(cell AS BIGINT), NULL) AS bigint_value,
       if(inferred_type = 'double', TRY_CAST(cell AS DOUBLE), NULL) AS double_value,
       if(inferred_type = 'string', cell, NULL) AS string_value
FROM cells JOIN ({INFER_FILE_SCHEMAS}) USING (file_name, column_no)
"""

COPIED_FILES = """
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY length(file_name), file_name)
           AS original_file,
       file_name <> original_file AS is_copy, len(content) AS line_count
FROM (SELECT file_name, list((line_no, line_text) ORDER BY line_no) AS content
      FROM loan_file_lines GROUP BY file_name)
"""
