"""Run a corpus job from the command line: ``python -m tabwright.llm JOB INPUT OUTPUT``."""

from argparse import ArgumentParser

from tabwright.cli import add_job_subcommands, main
from tabwright.llm import jobs

main(add_job_subcommands(ArgumentParser(prog="tabwright.llm"), jobs))
