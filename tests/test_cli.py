import pytest

from samefirm import cli
from samefirm.sources.outputs import SnapshotTable
from tests.support import rows


def test_job_runs_with_options_and_writes_output(spark, odd_dir, tmp_path, capsys):
    cli.main(
        ["frequent_name_tokens", odd_dir, "--count", "2", "--output-dir", str(tmp_path)]
    )
    output_df = SnapshotTable(spark, f"{tmp_path}/frequent_name_tokens").read()
    assert set(rows(output_df, "token", "token_rank")) == {("velm", 1), ("tools", 2)}
    assert "velm" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.find_jobs())
