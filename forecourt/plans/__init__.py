"""Named jobs and reports, each a function ``(spark, data_dir, ...) -> DataFrame``.

``data_dir`` is a directory of ``<table>.parquet`` tables or a store. Jobs that write output take an optional
destination, which defaults to a new directory in the shared scratch space. The ``sql`` directory holds
plain SQL reference implementations of the jobs with exact results, which the tests compare against.
"""
