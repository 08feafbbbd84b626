"""Portuguese-header files: raw captures in, enriched exports out and back.
File contents are made up for the tests."""

from __future__ import annotations

import datetime as dt

from vitrine.operators import enrich
from vitrine.operators.stamping import stamp_batch
from vitrine.sources import legacy

RAW = (
    "Produto,Marca,Preço,Preço Original\n"
    "Jaqueta Alfa,Norte & Sul,R$ 1.426,R$ 5.130\n"
    "\"Blazer, \"\"Beta\"\"\",Marca X,R$ 2.682,Original não disponível\n"
    "Camisa Gama,Marca Y,Preço indisponível,R$ 800\n"
)


def test_raw_files_to_enriched_files(spark, tmp_path):
    folder = tmp_path / "bruto"
    folder.mkdir()
    (folder / "promo_01022024.csv").write_text(RAW, encoding="utf-8")
    (folder / "promo_01022024_1.csv").write_text(RAW.replace("R$ 1.426", "R$ 1.000"), encoding="utf-8")
    raw = legacy.read_raw_files(spark, str(folder))
    rows = sorted(raw.collect(), key=lambda r: (r["batch_id"], r["pos"]))
    assert [(r["batch_id"], r["pos"]) for r in rows] == [
        ("promo_01022024", 1), ("promo_01022024", 2), ("promo_01022024", 3),
        ("promo_01022024_1", 1), ("promo_01022024_1", 2), ("promo_01022024_1", 3),
    ]
    assert rows[1]["product"] == 'Blazer, "Beta"'
    when = dt.datetime(2024, 2, 1, 10, 37, 51)
    enriched = enrich.enrich_offers(stamp_batch(raw, when))
    out = str(tmp_path / "tratado")
    legacy.write_enriched_files(enriched, out)
    back = sorted(legacy.read_enriched_files(spark, out).collect(), key=lambda r: (r["product"], r["price"] or 0))
    assert len(back) == 6
    assert {r["batch_ts"] for r in back} == {when}
    first = [r for r in back if r["product"] == "Jaqueta Alfa" and r["price"] == 1426][0]
    assert (first["discount"], first["discount_pct"], first["price_tier"]) == (0.722, 72.2, "Pouco Luxoso")


def test_newest_raw_file(spark, tmp_path):
    import os
    import time

    folder = tmp_path / "bruto"
    folder.mkdir()
    old, new = folder / "promo_01022024.csv", folder / "promo_02022024.csv"
    old.write_text(RAW, encoding="utf-8")
    new.write_text(RAW.replace("R$ 1.426", "R$ 999"), encoding="utf-8")
    now = time.time()
    os.utime(old, (now, now))
    os.utime(new, (now - 3600, now - 3600))
    rows = legacy.read_newest_raw_file(spark, str(folder)).collect()
    assert {r["batch_id"] for r in rows} == {"promo_01022024"}


def test_serving_files_use_the_eight_headers(spark, tmp_path):
    import glob

    from vitrine.operators import history

    folder = tmp_path / "bruto"
    folder.mkdir()
    (folder / "promo_03022024.csv").write_text(RAW, encoding="utf-8")
    raw = legacy.read_raw_files(spark, str(folder))
    enriched = enrich.enrich_offers(stamp_batch(raw, dt.datetime(2024, 2, 3, 9, 0, 0)))
    out = str(tmp_path / "serving")
    legacy.write_serving_files(history.serving_projection(enriched), out)
    files = glob.glob(out + "/*.csv")
    headers = {open(f, encoding="utf-8").readline().strip() for f in files}
    assert headers == {",".join(h for h, _ in legacy.SERVING_HEADERS)}
    rows = sum(len(open(f, encoding="utf-8").read().splitlines()) - 1 for f in files)
    assert rows == 3
