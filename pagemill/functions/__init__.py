"""Column rules: built-in Spark expressions, evaluated in the JVM with codegen."""
