"""The command line runs a multi-table sync and plans the next run."""

from tidemark.__main__ import main


def test_replicate_then_plan(spark, tables_small, tmp_path, capsys):
    root = str(tmp_path / "replicas")
    status = main(["replicate", "--tables", tables_small, "--root", root, "--parallelism", "2"])
    out = capsys.readouterr().out
    # the manifest names a table without a snapshot and a key without a column, so the run fails overall
    assert status == 1
    assert "receipts" in out and "failed" in out
    assert main(["plan", "--tables", tables_small, "--root", root]) == 0
    plan = capsys.readouterr().out
    assert "none" in plan and "snapshot" in plan
