import inspect

import pytest

from tripflow.cli import JOBS, build_parser


def test_every_job_takes_a_session_and_a_folder():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "source_dir"], name


def test_jobs_of_every_area_are_found():
    assert {"trip_table_shape", "medallion_refresh", "score_trip_requests", "zone_duration_stream"} <= JOBS.keys()
    assert not {"serving_model", "DataFrame", "trip_log_rows"} & JOBS.keys()


def test_parser_accepts_known_jobs_only():
    args = build_parser().parse_args(["trip_table_shape", "/data/raw", "--show", "5"])
    assert (args.job, args.source_dir, args.show) == ("trip_table_shape", "/data/raw", 5)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["no_such_job", "/data/raw"])
