"""Entry point for ``python -m tabwright``."""

from tabwright.cli import main

main()
