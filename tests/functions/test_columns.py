from __future__ import annotations

from datetime import date

import pytest

from tabwright.functions import codes, dates, text


def test_month_start_crosses_year_boundary():
    assert dates.month_start(date(2016, 2, 28), 3) == date(2015, 11, 1)
