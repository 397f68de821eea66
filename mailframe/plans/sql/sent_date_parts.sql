SELECT sent, year AS sent_year, '2020' AS current_year
FROM stored_messages LEFT JOIN date_readings USING (sent)
