"""Backtests, effect spread, recommendations and learned vectors against plain Python on small tables."""

from __future__ import annotations

import datetime
import hashlib
import math
import random
import statistics

import pytest
from marquee.plans import model


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_validation_error_by_month_adds_up(spark, tables):
    months = model.validation_error_by_month(spark, tables).collect()
    total = model.final_validation(spark, tables).first()
    assert sum(r["n"] for r in months) == total["n_validation"]
    assert sum(r["n"] * r["rmse"] ** 2 for r in months) == pytest.approx(total["n_validation"] * total["rmse"] ** 2)
