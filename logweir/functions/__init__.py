"""Column expressions shared by all jobs. They are built-ins only, so they run in the JVM."""
