"""End-to-end jobs and serving queries.

Each job function takes ``(spark, tables_dir)`` plus keyword parameters and
reads its input tables as ``<tables_dir>/<name>.parquet``. Jobs that keep state
(views, archive, star, checkpoints) write under a fresh run folder inside the
cluster's shared checkpoint folder (see ``sitepulse.session``).
"""
