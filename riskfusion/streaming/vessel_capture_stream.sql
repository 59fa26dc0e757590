-- uses: vessel_message_decode
SELECT * FROM vessel_message_decode WHERE latitude BETWEEN 25 AND 27.5 AND longitude BETWEEN 55.5 AND 58
