"""Jobs: each ``run_*`` function takes a session and a folder of tables,
composes the operators into one lazy plan, performs the writes the job owns
(under a fresh run folder in the shared folder) and returns the result."""
