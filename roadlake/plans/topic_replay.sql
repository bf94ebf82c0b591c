-- Raw envelopes of topic vehical_data.
SELECT * FROM feed_messages WHERE topic = 'vehical_data'
