"""Jobs over a folder of relay logs.

Every job is a function ``job(spark, root, ...) -> DataFrame`` where ``root``
holds the logs as ``{root}/{name}.parquet``.  Jobs that write tables put them in
a fresh folder under the session's shared checkpoint folder and return what they
read back.
"""
