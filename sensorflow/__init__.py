"""sensorflow: sensor-reading feature extraction on Apache Spark.

Decodes JSON and protobuf sensor readings from topic dumps or live topics,
computes per-reading trailing means and hopping/tumbling window means in
event time, enriches device records through registered functions, and
writes checkpointed results, all as DataFrame, SQL and Structured
Streaming code.
"""

__version__ = "0.1.0"
