"""gaugeflow: ingest and validate building sensor readings with Spark.

Readings arrive as JSON-lines files landed by gateways or as keyed topic
messages. The library parses them against a fixed seven-field schema, derives
event and ingest times, drops incomplete or out-of-range readings and appends
the rest to append-only tables (Bronze for files, Silver for messages, which
also keeps each message's lineage). Every transform is a DataFrame-to-DataFrame
function, so the same code runs on batches and on Structured Streaming queries.

Layout:
    rules       schemas, column lists and the default validation rules
    functions   column expressions: event time, ingest time, UTC text, JSON
    operators   DataFrame transforms: cleaning, quarantine, profiling, reports
    sources     readers and writers: file streams, topics, tables
    streaming   long-running ingest jobs and their bounded runs
    plans       ready-made queries over a folder of stored tables
"""

from gaugeflow.rules import DEFAULT_RULES, SensorRules

__all__ = ["DEFAULT_RULES", "SensorRules"]
