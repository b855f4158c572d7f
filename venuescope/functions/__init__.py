"""Pure Column -> Column building blocks. Everything here compiles to
JVM-side expressions inside whole-stage codegen; no Python UDFs."""
