-- The accepted records of every directory file.
WITH files AS (
    SELECT *, [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line != ''] AS lines
    FROM universe_exports
), lines AS (
    SELECT export_id, fetched_at, generate_subscripts(lines, 1) - 1 AS record_number, unnest(lines) || ',' AS line
    FROM files
), parsed AS (
    SELECT
        *,
        [
            if(cell[1] = '"',
                replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_replace(cell, '^"(?:[^"]|"")*"', ''),
                cell)
            FOR cell IN regexp_extract_all(line, '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1)
        ] AS cells
    FROM lines
    WHERE regexp_full_match(line, '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),)*')
), headers AS (
    SELECT
        export_id,
        [lower(regexp_replace(regexp_replace(cell, '^(\d)', '_\1'), '[^\pL0-9_]+', '_', 'g')) FOR cell IN cells] AS names
    FROM parsed
    WHERE record_number = 0
), records AS (
    SELECT
        * REPLACE ([
            if(cell IN ('', 'nan', 'NaN', 'None', '<NA>', 'NaT', 'NA', 'N/A', 'n/a', 'NULL', 'null'), NULL, cell)
            FOR cell IN cells
        ] AS cells)
    FROM parsed JOIN headers USING (export_id)
    WHERE record_number > 0 AND len(cells) <= len(names)
)
SELECT
    export_id,
    record_number::INTEGER AS record_number,
    cells[list_position(names, 'fantasy_id')] AS fantasy_id,
    cells[list_position(names, 'full_name')] AS full_name,
    cells[list_position(names, 'fg_id')] AS fg_id,
    cells[list_position(names, 'fg_minor_id')] AS fg_minor_id,
    cells[list_position(names, 'pro_id')] AS pro_id,
    cells[list_position(names, 'birthday')] AS birthday,
    cells[list_position(names, 'positions')] AS positions,
    fetched_at AS load_time
FROM records
