"""One function per named query, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the stored tables as ``<name>.parquet``.
Every function reads its inputs with declared schemas, composes the operators
of this package, and returns a lazy DataFrame; nothing is collected to the
driver.
"""
