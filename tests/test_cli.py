import pytest

from panelcast.cli import main
from panelcast.jobs import JOBS
from tests.tables import utc, write_rows


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_stream_processes_available_data_and_exits(spark, tmp_path, capsys):
    upload_rows = [{"hospital_name": "东站", "received_at": utc(2)}]
    write_rows(tmp_path / "province_feed" / "1.parquet", "province_feed", upload_rows)
    main(
        [
            "stream",
            "outlet_status",
            "--input",
            str(tmp_path),
            "--uploads",
            str(tmp_path),
            "--output",
            str(tmp_path),
        ]
    )
    assert "东站" in capsys.readouterr().out


@pytest.mark.parametrize(
    "extra, message",
    [([], "no such table"), (["--option", "colour=red"], "no option colour")],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, extra, message
):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "product_master",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
                *extra,
            ]
        )
    assert message in capsys.readouterr().err
