"""The model jobs end to end on the smallest tables with a few rounds, and the tables they store."""

import os

import pytest
from lendsight.plans import features as ft
from conftest import GOLDEN, FrameTables, _ts


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_a_new_page_code_gets_a_column_in_both_tables(spark):
    # Made-up click on a page that isn't among the known codes.
    rows = {**GOLDEN, "t_click": GOLDEN["t_click"] + [(2, _ts("2016-10-05 10:00:00"), 77, 1)]}
    tables = FrameTables(spark, rows)
    domains = ft.domains_from_table(ft.learn_domains(tables))
    train, score = ft.training_table(tables, domains=domains), ft.scoring_table(tables, domains=domains)
    assert "pid_77" in train.columns and set(score.columns) == set(train.columns) - {"label"}
    assert train.where("uid = 2").first()["pid_77"] == pytest.approx(1 / 3)
