"""The command-line runner lists jobs and writes a job's result."""

from slicecopy.__main__ import available_jobs, main
from tests.oracle import duck


def test_list_names_every_job(capsys):
    main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available_jobs())
    assert {"migrate_all", "copy_facts", "slice_checksums"} <= listed


def test_job_result_is_written(spark, small, tmp_path):
    out = str(tmp_path / "slices")
    main(["fact_slices", small, "--out", out])
    expected = duck(small).execute("SELECT count(DISTINCT (DDATE, ID_POK)) FROM t_data").fetchone()[0]
    assert spark.read.parquet(out).count() == expected
