"""End-to-end jobs: each reads a source folder of raw CRM tables and returns a DataFrame.

Jobs that write tables, models or stream checkpoints put them under the work
folder derived from the session's ``spark.checkpoint.dir``.
"""
