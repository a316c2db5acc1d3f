import os

from starhouse.sources.landing import read_csv_text, snapshot_tables, write_csv


def test_csv_round_trip_is_lossless(spark, scratch):
    # made-up text values for the round trip
    rows = [(1, None), (2, ""), (3, "NA"), (4, "  padded  "), (5, 'a "quote", a \\ backslash\nand a newline'),
            (6, "Zoë Ødegård Nguyễn"), (7, "\\N"), (8, "\\\\N"), (9, "\\")]
    df = spark.createDataFrame(rows, "id long, t string")
    write_csv(df, f"{scratch}/t")
    back = read_csv_text(spark, f"{scratch}/t", ["id", "t"])
    assert sorted((int(r[0]), r[1]) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_snapshot_manifest_reports_empty_and_failed_tables(spark, scratch):
    full = spark.createDataFrame([(1, ["a", "b"])], "id long, tags array<string>")
    empty = spark.createDataFrame([], "id long")
    manifest = snapshot_tables(spark, {"full": full, "empty": empty, "broken": None}, scratch)
    got = {r["table_name"]: (r["row_count"], r["status"]) for r in manifest.collect()}
    assert got == {"full": (1, "copied"), "empty": (0, "empty"), "broken": (None, "failed")}
    assert os.path.isdir(f"{scratch}/full") and not os.path.exists(f"{scratch}/empty")
    assert read_csv_text(spark, f"{scratch}/full", ["id", "tags"]).first()["tags"] == '["a","b"]'
