"""The command-line runner."""

from farewatch.__main__ import main


def test_runs_a_job(spark, root, scratch):
    out = f"{scratch}/alerts"
    assert main(["price_alerts", f"{root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0
