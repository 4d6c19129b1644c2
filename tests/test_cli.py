def test_cli_backfill_prints_matching_windows(spark, sf0001, tmp_path, capsys):
    from tallyhouse.__main__ import main

    code = main(["backfill", sf0001, str(tmp_path / "wh"), "--lo", "2017-06-24", "--hi", "2017-07-20", "--days", "7"])
    lines = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines()]
    assert code == 0
    assert [line[0] for line in lines] == ["2017-06-24", "2017-07-02", "2017-07-09", "2017-07-16"]
    assert all(line[-1] == "True" for line in lines)


def test_cli_incremental_publishes_then_idles(spark, sf0001, tmp_path, capsys):
    from tallyhouse.__main__ import main
    from tallyhouse.sinks.warehouse import load_partitioned
    from tallyhouse.sources.tables import SourceTables

    wh = tmp_path / "wh"
    od = SourceTables(spark, sf0001).order_detail
    load_partitioned(od.where("trans_date <= '2018-12-25'"), str(wh / "order_detail"), "trans_date")
    assert main(["incremental", sf0001, str(wh), "--as-of", "2018-12-31"]) == 0
    first = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines()]
    assert {line[0] for line in first} == {"order_detail", "commission", "stats"}
    assert all("2018-12-26" <= line[1] <= "2018-12-31" for line in first)
    assert main(["incremental", sf0001, str(wh), "--as-of", "2018-12-31"]) == 0
    assert capsys.readouterr().out.strip() == ""
