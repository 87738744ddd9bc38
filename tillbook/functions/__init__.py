"""Column expressions shared by the operators. They use only built-in Spark functions, so they run in the JVM."""
