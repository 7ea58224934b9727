-- The clients added once the whole feed has arrived.
SELECT DISTINCT ON (client_code) client_code, line_id, full_name, passport, card_number
FROM load_feed ANTI JOIN restaurant_client USING (client_code)
WHERE kind = 'client' AND length(rtrim(client_code, ' ')) <= 20
ORDER BY client_code, line_id
