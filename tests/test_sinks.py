"""Round trips and reruns of the file sinks on hand-made rows. All offer
texts below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitrine import schema
from vitrine.operators import enrich

TS = dt.datetime(2024, 3, 5, 8, 9, 10, 987654)
ODD_TEXTS = [
    None, "", " lead and trail ", 'quote " inside', "comma, inside", "line\nbreak", "crlf\r\nend",
    "\ttab", "é 🧥 ® Ø", "\\N", '"', " ",
]


def _raw(spark, batch_id, n, ts=TS):
    rows = [
        (batch_id, ts, i + 1, ODD_TEXTS[i % len(ODD_TEXTS)], ODD_TEXTS[(i + 3) % len(ODD_TEXTS)],
         f"R$ {i}.{i:03d}", ODD_TEXTS[(i + 5) % len(ODD_TEXTS)])
        for i in range(n)
    ]
    return spark.createDataFrame(rows, schema.RAW_BATCH)


def _enriched(spark, batch_id, n, ts=TS):
    raw = _raw(spark, batch_id, n, ts).withColumn("landed_at", F.lit(ts))
    return enrich.enrich_offers(raw).drop("landed_at")


def test_serving_table_is_created_once_and_appended(spark, tmp_path):
    from vitrine import rules
    from vitrine.operators import history
    from vitrine.sources import catalog

    serving = history.serving_projection(_enriched(spark, "b9", 4))
    location = str(tmp_path / "serving")
    full = catalog.publish_table(serving, "vitrine_test", "serving_once", location)
    catalog.publish_table(serving, "vitrine_test", "serving_once", location)
    table = spark.table(full)
    assert table.count() == 8
    assert [f.name for f in table.schema.fields] == schema.SERVING_COLUMNS
    spark.sql(f"INSERT INTO {full} (product, price) VALUES ('x', 1.0)")
    row = spark.table(full).where(F.col("product") == "x").first()
    assert row["product_class"] == rules.SERVING_CLASS_DEFAULT
