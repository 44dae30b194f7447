"""End-to-end jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables accept an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. Rerunning a batch job on the same directory overwrites its tables; rerunning
a streaming or nightly job resumes it.
"""
