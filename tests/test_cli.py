from tallyfit.__main__ import main


def test_list_prints_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "word_count_export" in out and "listing_price_drift" in out
