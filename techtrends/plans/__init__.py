"""The analytics jobs, one module per source.

Each module has pure operators (DataFrames in, a DataFrame out) and job
functions ``(spark, data_dir)`` that read the landed tables below
``data_dir``, run the operators and perform the job's writes.
"""
