-- One row per data line of each current file, and one with a null pos for a file without any.
-- The lists hold time, ton, thrust, mfr, vl and anomaly_code, in this order.
WITH current_files AS (
    SELECT folder, filename, file_id, [l FOR l IN regexp_split_to_array(csv_text, '\r?\n') IF l != ''] AS lines
    FROM recording_files
    WHERE filename LIKE '%.csv'
    QUALIFY row_number() OVER (PARTITION BY folder, filename ORDER BY delivered_at DESC, file_id DESC) = 1
),
headers AS (
    SELECT folder, filename, file_id, [trim(c, ' ') FOR c IN string_split(lines[1], ',')] AS header
    FROM current_files
),
data_lines AS (
    SELECT file_id, pos, [trim(c, ' ') FOR c IN string_split(line, ',')] AS cells
    FROM (SELECT file_id, unnest(range(len(lines) - 1)) AS pos, unnest(lines[2:]) AS line FROM current_files)
),
picked AS (
    SELECT *, [nullif(nullif(cells[list_position(header, name)], ''), 'NaN') FOR name IN [
        if('timestamp' IN header, 'timestamp', 'time'), 'ton', 'thrust', 'mfr', 'vl', 'anomaly_code']] AS text
    FROM headers LEFT JOIN data_lines USING (file_id)
)
SELECT *,
    [if(regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(c AS DOUBLE)),
        try_cast(c AS DOUBLE), NULL) FOR c IN text] AS number,
    if(regexp_full_match(text[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'),
        epoch_us(try_cast(text[1] AS TIMESTAMP)), NULL) AS micros
FROM picked
