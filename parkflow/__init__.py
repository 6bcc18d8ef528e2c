"""parkflow: theme-park event analytics on Apache Spark.

Raw JSON events (gate entries, hotel check-ins, ride queues, ticket, food and
gift sales) are landed in an hour-partitioned lake, loaded into typed bronze
tables, cleaned into silver tables and joined to dimensions in a gold star
schema, with data tests at every layer.  Everything is expressed with
DataFrames so that Catalyst plans the work and Spark distributes it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
