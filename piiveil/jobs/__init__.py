"""Ready-to-run jobs. Each takes a session and the folder holding the tables
(``<root>/<name>.parquet``) and returns its result as a DataFrame; jobs that
write put their output in a new folder below the session's work folder
(:func:`piiveil.session.work_dir`)."""
