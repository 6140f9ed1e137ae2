"""Jobs: each reads the raw tables of a folder and returns its result.

A job function takes ``(spark, root)``, where ``root`` is the folder holding
the ``<table>.parquet`` inputs.  Jobs that curate a table also write it below
the session's work folder (see :func:`precis.session.work_dir`) and return
the stored table.
"""
