"""roadlake: Spark-native ingestion and analytics for vehicle and road telemetry.

Five feeds (vehicle, gps, traffic camera, weather, emergency) arrive as keyed JSON
messages on topics. The library parses them against fixed schemas, lands them as
Parquet lake tables with Structured Streaming, and answers tracking, traffic,
weather, incident and data-quality questions over the lake and the topics with
DataFrame jobs that scale out on a cluster.
"""

__version__ = "0.1.0"
