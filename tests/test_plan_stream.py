"""Plans attached to files while both arrive as streams."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from pricelens.schemas import PLAN_COLUMNS
from pricelens.session import new_work_folder
from pricelens.streaming.plans import attach_plans

FILE = "path string, fn string, modificationTime timestamp"
OFFER = (
    "fn string, fetched_at timestamp, date date, filename string, plan_id string, plan_id_type string,"
    " plan_market_type string, employer string, entity_name string, entity_type string"
)
START = datetime(2024, 1, 1)


def made_up_rows() -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(5)
    files = [(f"f{i}", f"n{draw.randrange(25)}", START + timedelta(hours=draw.randrange(2400))) for i in range(60)]
    offers = [
        (f"n{draw.randrange(25)}", START + timedelta(hours=draw.randrange(2400)), None, "t", draw.choice(["1", "2", None]), None, "m", "e", "x", None)
        for _ in range(60)
    ]
    # On both limits and one second beyond them, and an offer that comes twice.
    noon = START + timedelta(days=50)
    files += [(f"limit{i}", f"limit{i}", noon) for i in range(4)] + [("none", None, noon)]
    for i, away in enumerate((timedelta(days=-30), timedelta(days=7), timedelta(days=-30, seconds=-1), timedelta(days=7, seconds=1))):
        offers += [(f"limit{i}", noon + away, None, "t", "1", None, None, None, None, None)] * 2
    return sorted(files, key=lambda r: r[2]), sorted(offers, key=lambda r: r[1])


def expected(files: list[tuple], offers: list[tuple]) -> dict:
    rows = {}
    for path, fn, landed in files:
        open_to = [o for o in offers if o[0] == fn and landed - timedelta(days=30) <= o[1] <= landed + timedelta(days=7)]
        first = min((o[1] for o in open_to), default=None)
        best = max((o for o in open_to if o[1] == first), key=lambda o: [(v is not None, v or "") for v in o[3:]], default=(None,) * 10)
        rows[path] = (fn, first, *best[4:])
    return rows


@pytest.mark.parametrize("cuts", [(1, 1), (3, 1), (1, 3)], ids=["at once", "files first", "offers first"])
def test_every_file_once_whatever_the_batches(spark, cuts):
    files, offers = made_up_rows()
    want = expected(files, offers)
    # Time must go on in both streams for the last files to be given up.
    end = START + timedelta(days=9999)
    last = [("end", "end", end)], [("end", end, *[None] * 8)]
    tables = [(files, FILE, cuts[0]), (offers, OFFER, cuts[1])]
    root = new_work_folder(spark, "plan-stream")
    places = [f"{root}/files", f"{root}/offers"]
    for step in range(max(cuts) + 1):  # each step restarts the stream from its checkpoint
        for place, (rows, schema, n), end_row in zip(places, tables, last):
            part = end_row if step == max(cuts) else rows[len(rows) * step // n : len(rows) * (step + 1) // n]
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(place)
        streams = [spark.readStream.schema(schema).parquet(place) for place, (_, schema, _) in zip(places, tables)]
        q = attach_plans(*streams).writeStream.format("parquet").option("path", f"{root}/rows").option("checkpointLocation", f"{root}/progress")
        q.trigger(availableNow=True).start().awaitTermination()
    got = spark.read.parquet(f"{root}/rows").collect()
    assert len(got) == len(want)
    assert {r.path: (r.fn, r.fetched_at, *[r[c] for c in PLAN_COLUMNS]) for r in got} == want
