"""Score and heartbeat records survive a JSON round trip exactly."""

from __future__ import annotations

import json
import os
import tempfile

from faultline.plans import scoring as S
from faultline.sources import records
from faultline.sources.tables import read_table

from conftest import TINY
from test_scoring import made_up_impacts


def _rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()),
                  key=repr)


def test_scores_round_trip(spark):
    catalogue = read_table(spark, TINY, "incident_catalogue")
    scores = S.score_attempts(read_table(spark, TINY, "attempts"), catalogue,
                              read_table(spark, TINY, "attempt_marts"),
                              made_up_impacts(spark, catalogue))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = records.write_scores(scores, os.path.join(folder, "scores"))
    back = records.read_scores(spark, path)
    assert back.columns == S.SCORE_COLUMNS
    assert _rows(back) == _rows(scores)
    # one JSON array per file, as a single evaluation run writes it
    array_dir = os.path.join(folder, "arrays")
    os.makedirs(array_dir)
    with open(os.path.join(array_dir, "scores.json"), "w") as fh:
        json.dump([r.asDict() for r in scores.collect()], fh, indent=2)
    assert _rows(records.read_scores(spark, array_dir, array_files=True)) == _rows(scores)


def test_heartbeats_round_trip(spark):
    hb = read_table(spark, TINY, "heartbeats")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hb.write.json(os.path.join(folder, "hb"))
    assert _rows(records.read_heartbeats(spark, os.path.join(folder, "hb"))) == _rows(hb)
