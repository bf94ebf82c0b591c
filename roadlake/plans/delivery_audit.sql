-- Envelope rows per topic partition.
SELECT topic, partition, count(*) AS messages FROM feed_messages GROUP BY ALL
