WITH cut AS (
    SELECT line_no, line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM metadata_lines
),
unquoted AS (
    SELECT line_no, [nullif(if(c LIKE '"%', replace(c[2:-2], '""', '"'), c), '') FOR c IN raw] AS cell
    FROM cut
    WHERE len(raw) <= 14 AND array_to_string(raw, ',') = line_text
),
checked AS (
    SELECT *,
        [if(regexp_full_match(c, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(c AS DOUBLE)),
            c, NULL) FOR c IN cell] AS number,
        [CASE lower(trim(c, ' ')) WHEN 'true' THEN true WHEN '1' THEN true
                                  WHEN 'false' THEN false WHEN '0' THEN false END FOR c IN cell] AS flag,
        [try_cast(trunc(try_cast(c AS DECIMAL(38, 12))) AS BIGINT) FOR c IN number] AS whole
    FROM unquoted
)
SELECT line_no, whole[1] AS uid, cell[2] AS filename, whole[3] AS test_id, whole[4] AS sn,
    number[5]::DOUBLE AS test_pressure, cell[6] AS test_mode,
    flag[7] AS vl1, flag[8] AS vl2, flag[9] AS vl3, flag[10] AS anomalous,
    coalesce(number[11]::DOUBLE, 0) AS anomaly_code, number[12]::DOUBLE AS cumulated_throughput,
    number[13]::DOUBLE AS cumulated_on_time, number[14]::DOUBLE AS cumulated_pulses
FROM checked
WHERE uid IS NOT NULL AND filename IS NOT NULL AND test_id IS NOT NULL AND sn IS NOT NULL
