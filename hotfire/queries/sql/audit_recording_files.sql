SELECT folder, filename, file_id,
    CASE WHEN count(header) = 0 THEN 'empty'
         WHEN bool_or(len(cells) > len(header)) THEN 'bad_line'
         WHEN bool_or(list_count(text[2:4]) > list_count(number[2:4]))
             OR count(text[1]) NOT IN (count(number[1]), count(micros)) THEN 'bad_value'
         ELSE 'ok' END AS status,
    count(pos) AS n_lines
FROM {recording_lines}
GROUP BY ALL
