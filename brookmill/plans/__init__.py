"""End-to-end pipelines that run each job against a stored dataset.

A plan is a function of ``(spark, sf_dir)``, where ``sf_dir`` is a directory containing the Parquet tables declared in
``brookmill.sources.dataset``. It passes those tables to a job in their production form (text files, a topic
or a table), runs the job with its output under the shared work directory, and reads back the result.

Each plan module has a matching ``*_sql`` module that defines the expected results in DuckDB SQL for the tests.
"""
