"""Physical plan shapes: the work stays in the JVM, shuffles once where it should, and reads only needed columns."""

from __future__ import annotations

import contextlib
import io
import re

from frames import data_root

from caleta.operators import stations as S
from caleta.plans.compliance import ComplianceStages
from caleta.plans.readings import ReadingsStages, collapse_replicates_mean

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_collapse_plan(spark):
    stages = ReadingsStages.from_folder(spark, str(data_root() / "sf0.001"))
    text = plan(stages.clean("mean"))
    assert not any(node in text for node in PYTHON_NODES + CARTESIAN_NODES)
    assert text.count("BroadcastHashJoin") >= 2
    # one hash shuffle, on the collapse key, after the partial aggregation
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert len(shuffles) == 1 and shuffles[0].startswith("body")
    assert "partial_" in text


def test_position_votes_read_four_columns_and_keep_parsing_out_of_the_scan_filter(spark):
    stages = ReadingsStages.from_folder(spark, str(data_root() / "sf0.001"))
    text = plan(S.station_canonical_coordinates(stages.typed))
    assert "ReadSchema: struct<body:string,station:string,lat_raw:string,lon_raw:string>" in text
    # filters hold only the cheap null checks; every parse is in a projection
    conditions = re.findall(r"Condition : (.*)", text)
    assert conditions and not any("RLIKE" in c or "regexp_replace" in c or "gettimestamp" in c for c in conditions)
    assert not any(node in text for node in PYTHON_NODES + CARTESIAN_NODES)


def test_python_only_in_the_page_pass(spark):
    stages = ComplianceStages.from_folder(spark, str(data_root() / "sf0.001"))
    text = plan(stages.events)
    # one pass over the listing pages, one over the detail pages
    assert len(re.findall(r"^\(\d+\) MapInArrow", text, re.M)) == 2
    assert not any(node in text for node in CARTESIAN_NODES)


def test_station_names_and_positions_join_clean_rows_not_readings(spark, sf_small):
    plan = collapse_replicates_mean(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Join") < plan.index("Aggregate")
