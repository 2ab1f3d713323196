"""Predefined queries. Each takes a Spark session and a dataset directory and returns a DataFrame.

Queries that run a job write to a new directory in the shared scratch space and read the result
back. To keep the output, call the job in ``examlake.plans`` or ``examlake.streaming`` directly.
"""
