"""Reading the old cumulative log and loose raw files. All offers are made up for the tests."""

from __future__ import annotations

import csv
import os
import random

import pytest
from vitrine.plans.refresh import Stores
from vitrine.sources.cumulative_log import read_cumulative_log
from vitrine.sources.legacy import ENRICHED_HEADERS, RAW_HEADERS, SERVING_HEADERS

PRODUCTS = ["Jaqueta", "Blazer, fino", 'Camisa "X"', "Colete\nde lã", "a\r\nb", '"\n"\n', " Produto,Marca ", "\n\n,\n", "é®"]


@pytest.mark.parametrize("block", ["300b", "128m"])
def test_log_records_take_the_layout_of_the_last_header(spark, tmp_path, block):
    """Small blocks put headers, records and open quotes on both sides of a cut."""
    rng, want = random.Random(6), []
    with open(tmp_path / "log.csv", "w", newline="", encoding="utf-8") as file:
        write = csv.writer(file, lineterminator="\n")
        for run in range(12):
            layout = ENRICHED_HEADERS if run % 3 else SERVING_HEADERS
            write.writerow([h for h, _ in layout])
            for k in range(rng.randint(0, 9)):
                row = {
                    "product": rng.choice(PRODUCTS), "brand": rng.choice(PRODUCTS), "price": f"{k}{'.0' * (run % 2)}",
                    "original_price": "", "batch_ts": f"0{1 + run % 9}-02-2024 03:04:05", "discount": "0.5", "price_tier": "Luxoso",
                    "vs_mean": "Alta", "discount_pct": "50.0", "product_class": "Blazer",
                }
                write.writerow([row[name] for _, name in layout])
                brand, mean = (row["brand"], "Alta") if run % 3 else (None, None)
                want.append((row["product"], brand, k, None, 1 + run % 9, 0.5, "Luxoso", mean, 50.0, "Blazer"))
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        got = [(*r[:4], r[4].day, *r[5:]) for r in read_cumulative_log(spark, str(tmp_path / "log.csv")).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _loose_file(folder, name, rows, time):
    with open(folder / name, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([[h for h, _ in RAW_HEADERS], *rows])
    os.utime(folder / name, (time, time))
