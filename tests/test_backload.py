"""Loading export files, on made-up items with known results."""

import datetime as dt
import json

from passline.plans import backload
from passline.sources.partitioned import append_new_ids

SESSION = "5D0C0A1E-7b3f-4c2a-9e61-000000000000"
COUNTS = ["visitor_in", "female_in", "male_in", "visitor_peak", "female_peak", "male_peak", "visitor_out", "female_out", "male_out"]


def _line(**values):
    def of(v):
        return {"NULL": True} if v is None else {"S": v} if isinstance(v, str) else {"N": str(v)}
    return json.dumps({"Item": {k: of(v) for k, v in values.items()}}, ensure_ascii=False)


def _reading(i, when="2024-03-14T23:30:00Z", camera="far", **more):
    return _line(id=i, recording_time=when, camera_type=camera, client_id=1, **({c: 1 for c in COUNTS} | more))


def _detection(i, when="2024-03-14T09:00:00+07:00", track="007", session=SESSION):
    return _line(id=i, recording_time=when, object_id=track, session_id=session, gender="Ménn\n", confidence=0.5, unknown="x")


def _write(folder, feed, *files):
    (folder / feed).mkdir(parents=True)
    for n, lines in enumerate(files):
        (folder / feed / f"{n}.json").write_text("\n".join(lines), encoding="utf-8")


def test_exports_are_loaded_once_and_bad_items_set_aside(spark, tmp_path):
    exports, stores = tmp_path / "exports", str(tmp_path / "stores")
    _write(exports, "counter_readings", [_reading("a"), _reading("a"), _reading("b", male_out=None), _reading("c", camera="near")], [_reading("d", when="NaT")])
    _write(exports, "crossings", [_line(id="e", activity_date="2024-03-14T09:00:00+07:00", gender=" male"), _line(id="f", activity_date="invalid")])
    _write(exports, "detections", [_detection("g"), _detection("h", track="n/a"), _detection("i", session="x", track="-1")], [_detection("j", when="2024-02-30T09:00:00+07:00")])

    def load():
        return {(r.feed, r.date and r.date.day): tuple(r)[2:] for r in backload.load_exports(spark, str(exports), stores).collect()}

    expected = {("counter_readings", 15): (3, 1, 1), ("counter_readings", None): (1, 1, 0), ("crossings", 14): (1, 1, 0), ("crossings", None): (1, 0, 1),
                ("detections", 14): (3, 1, 2), ("detections", None): (1, 0, 1)}
    assert load() == expected
    assert load() == expected
    read = lambda name: {r.id: r for r in spark.read.parquet(f"{stores}/{name}").collect()}
    sizes = {name: spark.read.parquet(f"{stores}/{name}").count() for name in ("counter_readings", "crossings", "detections", "detections_rejected")}
    assert sizes == {"counter_readings": 2, "crossings": 1, "detections": 1, "detections_rejected": 3}
    assert read("crossings")["e"].gender == " male" and read("counter_readings")["d"].recording_time == "NaT"
    seen = read("detections")["g"]
    assert (seen.object_id, seen.session_id, seen.gender, seen.confidence, seen.date) == (7, SESSION.lower(), "Ménn\n", 0.5, dt.date(2024, 3, 14))
    reasons = {i: r.reasons for i, r in read("detections_rejected").items()}
    assert reasons == {"h": ["object_id_not_numeric"], "i": ["object_id_not_numeric", "session_id_not_uuid"], "j": ["event_time_unparsable"]}


def test_an_id_stored_under_one_date_is_not_added_under_another(spark, scratch):
    first, second = dt.date(2024, 3, 14), dt.date(2024, 3, 15)
    append_new_ids(spark, spark.createDataFrame([("a", first)], "id string, date date"), f"{scratch}/t", "id", "date")
    batch = spark.createDataFrame([("a", second), ("a", first), ("b", second)], "id string, date date").coalesce(1)
    assert [r.id for r in append_new_ids(spark, batch, f"{scratch}/t", "id", "date").collect()] == ["b"]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()) == [("a", first), ("b", second)]
