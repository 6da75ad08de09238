from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tabwright import cli
from tabwright.plans import bank


def test_cli_options_are_derived_from_job_signature():
    command = "bank recommend-multi-month in out --months 2015-05-28 2015-07-28"
    assert vars(cli.build_parser().parse_args(command.split())) == {
        "job": bank.recommend_multi_month,
        "input_dir": "in",
        "output_dir": "out",
        "months": [date(2015, 5, 28), date(2015, 7, 28)],
    }
