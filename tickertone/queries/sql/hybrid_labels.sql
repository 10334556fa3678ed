-- uses: intraday_labels overnight_labels
SELECT * FROM intraday_labels UNION ALL SELECT * FROM overnight_labels
