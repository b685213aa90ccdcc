"""Composed jobs. Each ``run_*`` function takes a session and the folder of landing tables and
returns the job's result as a lazy DataFrame; jobs that store data write it first and return what
a reader of the store sees."""
