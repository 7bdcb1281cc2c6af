SELECT fields[1] AS show_id, fields[2] AS show_type, fields[3] AS title, fields[4] AS director,
       fields[5] AS cast_list, fields[6] AS country, fields[7] AS date_added,
       try_cast(fields[8] AS BIGINT) AS release_year, fields[9] AS rating, fields[10] AS duration,
       fields[11] AS listed_in, fields[12] AS description
FROM (SELECT unnest(records[2:]) AS fields FROM ({{file_verdicts}}) WHERE reason IS NULL)
