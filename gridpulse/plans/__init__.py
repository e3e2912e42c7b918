"""Jobs: each function takes a session and a dataset folder and returns a DataFrame.

A dataset folder holds one ``<table>.parquet`` per table (see ``gridpulse.sources.Dataset``).
"""
