"""Jobs over a folder of tables: each reads its inputs with fixed schemas,
composes operators into one lazy plan, writes its outputs where the job
requires it, and returns the result DataFrame."""
