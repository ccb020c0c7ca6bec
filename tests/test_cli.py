"""The command line lists every job and runs one."""

from __future__ import annotations

from tidemark import cli


def test_list(capsys):
    cli.main(["list"])
    out = capsys.readouterr().out
    assert "mart_full_refresh" in out and "gold_daily_ohlc" in out


def test_run_writes_output(spark, tiny_dir, scratch):
    cli.main(["run", "raw_batch_inventory", tiny_dir, "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_pipeline_command(spark, scratch, capsys):
    from tidemark.schemas import RAW_FEED
    from tidemark.sinks.files import write_partitioned

    # Made-up raw batches in a stamp-partitioned raw zone.
    rows = [(1, 10, "2024-01-06T00:00:00", "L", "I", 1, s) for s in ("2024-01-07T06:00:00Z", "2024-01-08T06:00:00Z")]
    write_partitioned(spark.createDataFrame(rows, RAW_FEED), f"{scratch}/raw", ["ingestion_timestamp"])
    dump = f"{scratch}/dumps/a.sql"
    import os

    os.makedirs(os.path.dirname(dump))
    with open(dump, "w") as fh:
        fh.write("INSERT INTO `market_history` VALUES (1,5,500,'ITEM_1',1003,1,'2020-01-01 06:00:00',6);\n")
    cli.main(["pipeline", "--raw", f"{scratch}/raw", "--lake", f"{scratch}/lake", "--dump-glob", f"{scratch}/dumps/*.sql"])
    assert "full_refresh=True" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch}/lake/mart/market_price").count() == 3
