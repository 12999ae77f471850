"""Column expression builders that take and return Spark SQL strings.

Use them wherever Spark accepts an expression: `selectExpr`, `where`, `F.expr` or a SQL statement.
Each expression is sent to the JVM in a single call, which keeps planning fast for a 50-column
table. They use only built-in functions, never throw on bad data, and do not depend on the session
time zone or ANSI mode.
"""
