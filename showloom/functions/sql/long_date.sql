CASE WHEN regexp_full_match(date_text, '[A-Za-z]+ +[0-9]{1,2}, *[0-9]{4}') AND right(date_text, 4) <> '0000'
     THEN try_strptime(regexp_replace(date_text, '[ ,]+', ' ', 'g'), ['%B %d %Y', '%b %d %Y'])::DATE
END
