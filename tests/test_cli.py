from tillroll.__main__ import available_jobs, main


def test_cli_lists_and_writes(spark, sf0001, scratch, capsys):
    assert main(["--list"]) == 0
    listing = capsys.readouterr().out
    assert "monthly_growth" in listing and "top_products" in listing
    assert "top_products" in available_jobs()
    out = f"{scratch}/monthly"
    assert main(["monthly_sales", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 12
