"""Every query with an exact result matches its reference SQL and has a scalable physical plan."""

import importlib
import importlib.util

import pytest

from cohortwise.plans.catalog import MODULES, get_module_queries
from tests.support.duck import assert_matches_sql


def _queries_with_sql() -> list:
    cases = []
    for module in MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            statements = vars(importlib.import_module(f"{module.__name__}_sql"))
            for name, query in get_module_queries(module).items():
                if name.upper() in statements:
                    cases.append(pytest.param(query, statements[name.upper()], id=name))
    return cases


@pytest.mark.parametrize(("query", "sql"), _queries_with_sql())
def test_query_matches_sql(spark, warehouse, query, sql, capsys, monkeypatch):
    # The plan of a materialized result is only a scan, so also explain every DataFrame written.
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )

    result_df = query(spark, warehouse)
    assert_matches_sql(result_df, warehouse, sql)

    result_df.explain()
    plans = capsys.readouterr().out
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plans
    ]
