import os
import tempfile

from paddock.plans import laps
from paddock.sources.readers import RawTables


def _files(path):
    out = {}
    for d, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                out[os.path.join(d, f)] = os.stat(os.path.join(d, f)).st_mtime_ns
    return out


def test_reload_replaces_only_the_chosen_season(spark, data_dir):
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    path = os.path.join(tempfile.mkdtemp(prefix="paddock-seasons-"), "laps")
    laps.write_laps_by_season(raw.lap_times, raw.races, path)
    before = _files(path)
    total = spark.read.parquet(path).count()
    seasons = sorted(r.race_year for r in spark.read.parquet(path).select("race_year").distinct().collect())
    chosen = seasons[len(seasons) // 2]
    laps.write_laps_by_season(raw.lap_times, raw.races, path, [chosen])
    after = _files(path)
    others = {p: t for p, t in before.items() if f"race_year={chosen}/" not in p}
    assert others and all(after.get(p) == t for p, t in others.items())
    assert spark.read.parquet(path).count() == total
