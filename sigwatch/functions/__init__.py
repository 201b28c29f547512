"""Row-level formulas, written as composable Spark SQL expressions that run inside the JVM."""
