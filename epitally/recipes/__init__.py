"""Short example queries, each applying one panel transformation to the input tables.

Recipes cover common tasks and are meant to be copied and adapted. They use built-in Spark methods
where available. Each is paired with an equivalent DuckDB SQL query.
"""
