-- Key and value as text of the messages that reach topic vehical_data after the first start.
SELECT decode(key) AS key, decode(value) AS value FROM arriving_messages WHERE topic = 'vehical_data'
