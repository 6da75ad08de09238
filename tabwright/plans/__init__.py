"""The jobs, one package per prediction task.

Each job is a function of a session and an input folder that returns a DataFrame. Jobs that write
predictions, reports or models also take an ``output_dir``.
"""
