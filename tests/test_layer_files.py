"""Layer files load to tables; bad shapes are refused one by one."""

from __future__ import annotations

import json

from hearthmap.sources.layer_files import load_layer_files, loaded_rows

SQUARE = [[[0.0, 0.0], [2.0, 0.0], [2.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]
HOLE = [[0.5, 0.25], [1.0, 0.25], [1.0, 0.5], [0.5, 0.25]]


def test_layer_files_load(spark, tmp_path):
    polygon = {"type": "Polygon", "coordinates": SQUARE + [HOLE]}
    two = {"type": "MultiPolygon", "coordinates": [SQUARE, [[[5.5, 1.0], [6.0, 1.0], [6.0, -3.0], [5.5, 1.0]]]]}
    area = {"place_name": "work", "mode": "CAR", "cutoff_time": 10}
    files = {
        "places": {"work": {"coordinate": [44.5, -97.25], "time": "7:30am", "weekday": True}, "café": {"coordinate": None}},
        "isochrones": [area | {"shape": two}, area | {"cutoff_time": 15, "shape": None}, area | {"cutoff_time": 20, "shape": "no shape"}],
        "flood_1_in_20": {"type": "FeatureCollection", "features": [{"geometry": json.dumps(polygon)}, {"geometry": {"type": "Point"}}]},
        "flood_1_in_100": {"type": "FeatureCollection", "features": [{"geometry": polygon, "properties": {"a": 1}}]},
    }
    for name, content in files.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(content, indent=1), encoding="utf-8")
    stored, refused = load_layer_files(spark, str(tmp_path), f"{tmp_path}/work")
    assert sorted((tuple(r) for r in loaded_rows(stored).collect()), key=str) == sorted(
        [
            ("places", "work", None, None, None, None, -97.25, -97.25, 44.5, 44.5),
            ("places", "café", None, None, None, None, None, None, None, None),
            ("zones", "work", "CAR", 10, 2, 9, 0.0, 6.0, -3.0, 1.0),
            ("flood", "1 in 20 chance flood", None, None, 1, 9, 0.0, 2.0, 0.0, 1.0),
            ("flood", "1 in 100 chance flood", None, None, 1, 9, 0.0, 2.0, 0.0, 1.0),
        ],
        key=str,
    )
    assert sorted((r["source_key"], r["reason"]) for r in refused.collect()) == [("20|1", "bad_shape"), ("work|CAR|15", "null_shape"), ("work|CAR|20", "bad_shape")]
