import json

import pytest

from sensorlake import __main__ as cli
from sensorlake.plans import archive


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "dashboard_series" in names and "json_decode" in names
    assert all(not n.startswith("_") for n in names)


def test_prepare_archive_needs_a_csv_file():
    with pytest.raises(SystemExit):
        cli.main(["prepare_archive", "/nowhere", "/nowhere/out"])


def test_prepared_archive_has_a_folder_per_registered_device(spark, tmp_path):
    # Two readings made up for the test, one of an unregistered device.
    (tmp_path / "readings.csv").write_text(
        "ts,device,co,humidity,light,lpg,motion,smoke,temp\n"
        "1714772362.5,a,0.1,50,true,0.2,false,0.3,21.5\n"
        "1714772363.5,b,0.1,50,true,0.2,false,0.3,21.5\n")
    registry = spark.createDataFrame([("a", "device-a")], "device string, archive string")
    archive.prepare_archive(spark, str(tmp_path / "readings.csv"), registry, str(tmp_path / "archive"))
    assert [p.name for p in (tmp_path / "archive").iterdir() if p.is_dir()] == ["archive=device-a"]
    line = spark.read.text(str(tmp_path / "archive")).select("value").first()[0]
    assert json.loads(line)["temp"] == 21.5 and json.loads(line)["ts"] == "2024-05-03T21:39:22.500Z"
