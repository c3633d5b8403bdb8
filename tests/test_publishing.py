"""Landing and compaction stopped before each file operation in turn, then run again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from awardlens.operators import validation
from awardlens.sources import publishing, raw_layer


def _rows(df):
    return sorted(map(str, df.collect()))


class Stops:
    """Lets a number of moves pass, then fails before the next one, as a lost machine would."""

    def __init__(self, monkeypatch, moves):
        self.left, move = moves, publishing._Folder.move

        def counted(folder, source, target):
            if not self.left:
                raise InterruptedError
            self.left -= 1
            move(folder, source, target)

        monkeypatch.setattr(publishing._Folder, "move", counted)


@pytest.fixture(scope="module")
def halves(spark, sf0001):
    batches = spark.read.parquet(f"{sf0001}/delivery_batches.parquet").orderBy("invoked_at").limit(12)
    tagged = validation.tag_records(validation.validate_route(batches)).withColumn("processing_timestamp", F.lit(dt.datetime(2025, 1, 1, 12)) + F.make_dt_interval(mins=F.col("batch_id") * 7 % 50))
    tagged = tagged.cache()
    return tagged.where("batch_id % 2 = 0"), tagged.where("batch_id % 2 = 1"), tagged


def test_a_stopped_landing_is_completed(spark, halves, tmp_path):
    first, second, both = halves
    whole = f"{tmp_path}/whole"
    raw_layer.land_events(both, whole)
    want = _rows(raw_layer.read_landed(spark, whole))
    for moves in range(40):
        raw_dir = f"{tmp_path}/stopped-{moves}"
        raw_layer.land_events(first, raw_dir)
        with pytest.MonkeyPatch.context() as patched:
            stops = Stops(patched, moves)
            try:
                raw_layer.land_events(second, raw_dir)
            except InterruptedError:
                pass
        raw_layer.land_events(second, raw_dir)
        assert _rows(raw_layer.read_landed(spark, raw_dir)) == want, moves
        if stops.left:
            break
    assert moves > 2


def test_a_landing_leaves_stored_files_alone(spark, halves, tmp_path):
    _, _, both = halves
    early, late = both.where("processing_timestamp < '2025-01-01 12:25:00'"), both.where("processing_timestamp >= '2025-01-01 12:25:00'")
    raw_layer.land_events(early, f"{tmp_path}/raw")
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "raw").glob("year=*/**/*.json")}
    raw_layer.land_events(late, f"{tmp_path}/raw")
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "raw").glob("year=*/**/*.json")}
    assert before and before.items() < after.items()


def test_a_stopped_compaction_is_completed(spark, halves, tmp_path):
    first, second, _ = halves
    for moves in range(40):
        raw_dir = f"{tmp_path}/stopped-{moves}"
        raw_layer.land_events(first, raw_dir)
        raw_layer.land_events(second, raw_dir)
        want = _rows(raw_layer.read_raw_layer(spark, raw_dir))
        with pytest.MonkeyPatch.context() as patched:
            stops = Stops(patched, moves)
            try:
                raw_layer.compact_raw_layer(spark, raw_dir)
            except InterruptedError:
                pass
        assert _rows(raw_layer.compact_raw_layer(spark, raw_dir)) == want, moves
        if stops.left:
            break


def test_folders_of_replaced_partitions_move_at_once(spark, tmp_path, monkeypatch):
    layer = tmp_path / "layer"
    staged = publishing.staging_dir(str(layer))

    def write(folder, text):
        folder.mkdir(parents=True)
        (folder / "part.json").write_text(text)

    for day in range(1, 6):
        write(layer / f"month=01/day={day}", "old")
        write(tmp_path / staged / f"replace/month=01/day={day}", "new")
        write(tmp_path / staged / f"replace/month=03/day={day}", "new")
    write(layer / "month=02/day=1", "old")
    write(layer / "month=02/day=2", "old")
    write(tmp_path / staged / "replace/month=02/day=2", "new")
    stops = Stops(monkeypatch, 100)
    publishing.publish(spark, str(layer), staged)
    found = {str(p.relative_to(layer)): p.read_text() for p in layer.glob("month=*/*/*.json")}
    assert len(found) == 12 and [name for name, text in found.items() if text == "old"] == ["month=02/day=1/part.json"]
    # The folder of new files, two months aside and in or in only, and one day aside and in.
    assert 100 - stops.left == 1 + 2 + 1 + 2
