"""Column expressions shared by the jobs. All are Spark SQL built-ins, so they
stay inside whole-stage code generation; none is a Python UDF."""
