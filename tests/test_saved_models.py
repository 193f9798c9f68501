"""Models are saved once and used without fitting again; checked on the smallest tables with few trees."""

import numpy as np
import pytest
from tillwise.operators.features import  customer_features
from tillwise.plans import modeling


def test_scoring_prepares_the_customers_once(spark, sf0001, monkeypatch):
    class Enough(Exception):
        pass

    given = []

    def run(_spark, _tables_dir, table=None, **_options):
        given.append(table)
        if len(given) == 2:
            raise Enough

    monkeypatch.setattr(modeling, "model_table", lambda *_args: "customers")
    monkeypatch.setattr(modeling, "regression_run", run)
    monkeypatch.setattr(modeling, "classification_run", run)
    with pytest.raises(Enough):
        modeling.score_customers(spark, sf0001)
    assert given == ["customers", "customers"]
