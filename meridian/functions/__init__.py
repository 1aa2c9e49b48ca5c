"""Column expressions shared by the jobs; all are Spark built-ins, evaluated inside whole-stage codegen."""
